WITH RECURSIVE lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
, w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM edges),
r(i, id, rank) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM edges
  UNION ALL
  SELECT i + 1, dst, sum(rank / deg) * 0.85 + 0.15
  FROM r JOIN w ON id = src WHERE i < 10 GROUP BY i, dst)
, rb AS (SELECT iri, resource_id, ids, label, category FROM (
  SELECT *, row_number() OVER (PARTITION BY iri ORDER BY updated_at DESC, resource_id) AS rn,
         count(*) OVER (PARTITION BY iri) AS ids FROM resources) WHERE rn = 1),
top AS (SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id) AS position
        FROM r WHERE i = 10 QUALIFY position <= 20)
SELECT CAST(position AS INTEGER) AS position, id, rank, rb.resource_id, rb.label, rb.category
FROM top LEFT JOIN rb ON rb.iri = (CASE WHEN starts_with(id, '<') AND ends_with(id, '>') AND length(id) >= 2
                                       THEN substr(id, 2, length(id) - 2) END)
