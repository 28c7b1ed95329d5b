-- Targets of each source, repeats kept; compared as sorted lists.
WITH lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
parts AS (SELECT line_id, dump_id, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines),
edges AS (SELECT line_id, dump_id, p[1] AS src, p[2] AS predicate, p[3] AS dst FROM parts WHERE len(p) >= 3)
SELECT src, list(dst) AS links FROM edges GROUP BY src
