WITH lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
, ends AS (SELECT line_id, CASE WHEN starts_with(src, '<') AND ends_with(src, '>') AND length(src) >= 2 THEN substr(src, 2, length(src) - 2) END AS s, CASE WHEN starts_with(dst, '<') AND ends_with(dst, '>') AND length(dst) >= 2 THEN substr(dst, 2, length(dst) - 2) END AS d FROM edges),
u AS (SELECT line_id, s AS iri FROM ends WHERE s IS NOT NULL
      UNION SELECT line_id, d FROM ends WHERE d IS NOT NULL)
SELECT iri, count(*) AS lines FROM u
WHERE iri NOT IN (SELECT iri FROM resources) GROUP BY iri
