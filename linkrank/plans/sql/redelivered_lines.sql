SELECT line_id, count(*) AS copies FROM triple_lines GROUP BY line_id HAVING count(*) > 1
