WITH lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
, snaps AS (SELECT dump_id, snapshot_at, row_number() OVER (ORDER BY snapshot_at, dump_id) AS seq
          FROM dumps WHERE source = 'links' AND lang = 'en'),
sets AS (SELECT DISTINCT s.seq, e.src, e.dst FROM edges e JOIN snaps s USING (dump_id)),
steps AS (SELECT a.seq AS old_seq, b.seq AS new_seq, a.dump_id AS old_dump_id, b.dump_id AS new_dump_id
          FROM snaps a JOIN snaps b ON b.seq = a.seq + 1)
SELECT old_dump_id, new_dump_id, n.src, n.dst, 'added' AS change
FROM steps JOIN sets n ON n.seq = new_seq
WHERE NOT EXISTS (SELECT 1 FROM sets o WHERE o.seq = old_seq AND o.src = n.src AND o.dst = n.dst)
UNION ALL
SELECT old_dump_id, new_dump_id, o.src, o.dst, 'removed'
FROM steps JOIN sets o ON o.seq = old_seq
WHERE NOT EXISTS (SELECT 1 FROM sets n WHERE n.seq = new_seq AND o.src = n.src AND o.dst = n.dst)
