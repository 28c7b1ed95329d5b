-- Ranks of the current English links next to the highest rank each entity had in the last published run.
WITH RECURSIVE lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
snaps AS (SELECT dump_id, row_number() OVER (ORDER BY snapshot_at, dump_id) AS seq
          FROM dumps WHERE source = 'links' AND lang = 'en'),
se AS (SELECT p[1] AS src, p[3] AS dst, seq FROM parts JOIN snaps USING (dump_id) WHERE len(p) >= 3),
edges AS (SELECT src, dst FROM se WHERE seq = (SELECT max(seq) FROM se AS other WHERE other.src = se.src)),
w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM edges),
r(i, id, rank) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM edges
  UNION ALL
  SELECT i + 1, dst, sum(rank / deg) * 0.85 + 0.15
  FROM r JOIN w ON id = src WHERE i < 10 GROUP BY i, dst),
now AS (SELECT id, rank FROM r WHERE i = 10),
stripped AS (SELECT regexp_replace(value, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+', '') AS v
             FROM rank_lines WHERE run = 'ranks_bag_2026-10'),
given AS (SELECT regexp_extract(v, '^<<([^>]+)>> <hasRank> "([0-9.]+)" \.', 1) AS entity,
                 regexp_extract(v, '^<<([^>]+)>> <hasRank> "([0-9.]+)" \.', 2) AS num FROM stripped),
earlier AS (SELECT '<' || entity || '>' AS id, max(CAST(num AS DOUBLE)) AS previous_rank FROM given
            WHERE regexp_full_match(num, '[0-9]+\.?[0-9]*|\.[0-9]+') GROUP BY entity),
named AS (SELECT '<' || iri || '>' AS id, label FROM resources
          QUALIFY row_number() OVER (PARTITION BY iri ORDER BY updated_at DESC, resource_id) = 1)
SELECT id, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'lost' ELSE 'kept' END AS status, label
FROM now FULL JOIN earlier USING (id) LEFT JOIN named USING (id)
