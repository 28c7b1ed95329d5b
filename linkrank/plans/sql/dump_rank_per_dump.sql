WITH RECURSIVE lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
, le AS (SELECT dump_id, src, dst FROM edges WHERE dump_id IN (SELECT dump_id FROM dumps WHERE source = 'links')),
w AS (SELECT dump_id, src, dst, count(*) OVER (PARTITION BY dump_id, src) AS deg FROM le),
r(i, dump_id, id, rank) AS (
  SELECT DISTINCT 0, dump_id, src, CAST(1 AS DOUBLE) FROM le
  UNION ALL
  SELECT i + 1, w.dump_id, dst, sum(rank / deg) * 0.85 + 0.15
  FROM r JOIN w ON r.dump_id = w.dump_id AND id = src WHERE i < 10 GROUP BY i, w.dump_id, dst)
SELECT dump_id, id, rank FROM r WHERE i = 10
