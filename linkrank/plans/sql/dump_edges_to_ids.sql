WITH lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
, rb AS (SELECT iri, resource_id, ids, label, category FROM (
  SELECT *, row_number() OVER (PARTITION BY iri ORDER BY updated_at DESC, resource_id) AS rn,
         count(*) OVER (PARTITION BY iri) AS ids FROM resources) WHERE rn = 1)
SELECT e.line_id, s.resource_id AS src_id, d.resource_id AS dst_id
FROM edges e
LEFT JOIN rb s ON s.iri = (CASE WHEN starts_with(src, '<') AND ends_with(src, '>') AND length(src) >= 2 THEN substr(src, 2, length(src) - 2) END)
LEFT JOIN rb d ON d.iri = (CASE WHEN starts_with(dst, '<') AND ends_with(dst, '>') AND length(dst) >= 2 THEN substr(dst, 2, length(dst) - 2) END)
