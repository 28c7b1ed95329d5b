-- Ten unnormalised rounds over links between pages: names that redirect stand for the page they end at,
-- those in a cycle of redirects for its least name.
WITH RECURSIVE lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3),
redirects AS (SELECT src, min(dst) AS dst FROM edges
              WHERE predicate = '<http://kb.example.net/ontology/redirectsTo>' GROUP BY src),
walk(name, here, way) AS (
  SELECT src, dst, [src] FROM redirects
  UNION ALL
  SELECT name, dst, list_append(way, here) FROM walk JOIN redirects ON src = here WHERE NOT list_contains(way, here)),
pages AS (SELECT name, CASE WHEN list_contains(way, here) THEN list_min(way[list_position(way, here):]) ELSE here END AS page
          FROM walk WHERE list_contains(way, here) OR here NOT IN (SELECT src FROM redirects)),
links AS (SELECT coalesce(a.page, src) AS src, coalesce(b.page, dst) AS dst
          FROM edges LEFT JOIN pages a ON a.name = src LEFT JOIN pages b ON b.name = dst
          WHERE predicate <> '<http://kb.example.net/ontology/redirectsTo>'), w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM links),
r(i, id, rank) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM links
  UNION ALL
  SELECT i + 1, dst, sum(rank / deg) * 0.85 + 0.15
  FROM r JOIN w ON id = src WHERE i < 10 GROUP BY i, dst)
SELECT id, rank FROM r WHERE i = 10
