WITH RECURSIVE lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
, snaps AS (SELECT dump_id, snapshot_at, row_number() OVER (ORDER BY snapshot_at, dump_id) AS seq
          FROM dumps WHERE source = 'links' AND lang = 'en'),
pair AS (SELECT dump_id, seq FROM snaps WHERE seq >= (SELECT max(seq) FROM snaps) - 1),
le AS (SELECT p.seq, e.src, e.dst FROM edges e JOIN pair p USING (dump_id)),
w AS (SELECT seq, src, dst, count(*) OVER (PARTITION BY seq, src) AS deg FROM le),
r(i, seq, id, rank) AS (
  SELECT DISTINCT 0, seq, src, CAST(1 AS DOUBLE) FROM le
  UNION ALL
  SELECT i + 1, w.seq, dst, sum(rank / deg) * 0.85 + 0.15
  FROM r JOIN w ON r.seq = w.seq AND id = src WHERE i < 10 GROUP BY i, w.seq, dst),
o AS (SELECT id, rank FROM r WHERE i = 10 AND seq = (SELECT max(seq) - 1 FROM snaps)),
n AS (SELECT id, rank FROM r WHERE i = 10 AND seq = (SELECT max(seq) FROM snaps))
SELECT coalesce(o.id, n.id) AS id, o.rank AS rank_old, n.rank AS rank_new, n.rank - o.rank AS delta
FROM o FULL OUTER JOIN n ON o.id = n.id
