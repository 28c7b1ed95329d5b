WITH RECURSIVE lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
, wb AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM edges),
rb(i, id, rank) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM edges
  UNION ALL
  SELECT i + 1, dst, sum(rank / deg) * 0.85 + 0.15 FROM rb JOIN wb ON id = src WHERE i < 10 GROUP BY i, dst),
es AS (SELECT DISTINCT src, dst FROM edges),
ws AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM es),
rs(i, id, rank) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM es
  UNION ALL
  SELECT i + 1, dst, sum(rank / deg) * 0.85 + 0.15 FROM rs JOIN ws ON id = src WHERE i < 10 GROUP BY i, dst),
b AS (SELECT id, rank FROM rb WHERE i = 10),
s AS (SELECT id, rank FROM rs WHERE i = 10)
SELECT coalesce(b.id, s.id) AS id, b.rank AS rank_bag, s.rank AS rank_set, b.rank - s.rank AS diff
FROM b FULL OUTER JOIN s ON b.id = s.id
