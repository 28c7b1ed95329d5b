WITH lines AS (SELECT DISTINCT line_id, dump_id, value, loaded_at FROM triple_lines),
s AS (SELECT dump_id, count(*) AS lines,
             count(*) FILTER (WHERE len(regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+')) < 3) AS malformed,
             min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
      FROM lines GROUP BY dump_id)
SELECT coalesce(d.dump_id, s.dump_id) AS dump_id, d.source, d.lang,
       coalesce(s.lines, 0) AS lines, coalesce(s.malformed, 0) AS malformed,
       s.first_loaded, s.last_loaded
FROM dumps d FULL OUTER JOIN s ON d.dump_id = s.dump_id
