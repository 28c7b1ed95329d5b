WITH RECURSIVE lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
, settings(damping, reset) AS (VALUES (0.5, 0.5), (0.85, 0.15), (0.95, 0.05)),
w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM edges),
r(i, damping, reset, id, rank) AS (
  SELECT DISTINCT 0, CAST(damping AS DOUBLE), CAST(reset AS DOUBLE), src, CAST(1 AS DOUBLE) FROM edges, settings
  UNION ALL
  SELECT i + 1, damping, reset, dst, sum(rank / deg) * damping + reset
  FROM r JOIN w ON id = src WHERE i < 10 GROUP BY i, damping, reset, dst)
SELECT damping, id, rank FROM r WHERE i = 10
