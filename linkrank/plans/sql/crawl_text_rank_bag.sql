-- The crawl rendered as triple lines, split and ranked like the dump.
WITH RECURSIVE lines AS (SELECT '<http://kb.example.net/id/' || src_id || '> <http://kb.example.net/ontology/pageLink> <http://kb.example.net/id/' || dst_id || '> .' AS value
               FROM link_edges WHERE dst_id IS NOT NULL),
parts AS (SELECT regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
e AS (SELECT p[1] AS src, p[3] AS dst FROM parts WHERE len(p) >= 3),
w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM e),
r(i, id, rank) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM e
  UNION ALL
  SELECT i + 1, dst, sum(rank / deg) * 0.85 + 0.15 FROM r JOIN w ON id = src WHERE i < 10 GROUP BY i, dst)
SELECT id, rank FROM r WHERE i = 10
