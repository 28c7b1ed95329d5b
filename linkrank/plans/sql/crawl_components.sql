-- Every vertex with the smallest id it is connected to (links in both directions).
WITH RECURSIVE e AS (SELECT src_id AS a, dst_id AS b FROM link_edges WHERE dst_id IS NOT NULL
                     UNION SELECT dst_id, src_id FROM link_edges WHERE dst_id IS NOT NULL),
v AS (SELECT src_id AS id FROM link_edges UNION SELECT dst_id FROM link_edges WHERE dst_id IS NOT NULL),
reach(id, r) AS (SELECT id, id FROM v
                 UNION SELECT e.b, reach.r FROM reach JOIN e ON e.a = reach.id)
SELECT id, min(r) AS component FROM reach GROUP BY id
