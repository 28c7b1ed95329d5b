WITH lines AS (SELECT DISTINCT line_id, dump_id, loaded_at, revised_at FROM triple_lines
               WHERE revised_at IS NOT NULL),
l AS (SELECT dump_id, epoch_us(loaded_at) - epoch_us(revised_at) AS lag FROM lines)
SELECT dump_id, count(*) AS timed_lines, count(*) FILTER (WHERE lag > 2592000000000) AS late_lines,
       max(lag) / 86400000000.0 AS max_lag_days
FROM l GROUP BY dump_id
