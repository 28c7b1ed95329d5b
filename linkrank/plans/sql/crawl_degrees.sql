WITH o AS (SELECT src_id AS id, count(dst_id) AS out_deg, count(*) - count(dst_id) AS unresolved
           FROM link_edges GROUP BY src_id),
i AS (SELECT dst_id AS id, count(*) AS in_deg FROM link_edges WHERE dst_id IS NOT NULL GROUP BY dst_id)
SELECT coalesce(o.id, i.id) AS id, coalesce(out_deg, 0) AS out_deg, coalesce(in_deg, 0) AS in_deg,
       coalesce(unresolved, 0) AS unresolved
FROM o FULL OUTER JOIN i ON o.id = i.id
