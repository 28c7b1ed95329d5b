-- Distinct lines that split into fewer than three pieces.
WITH lines AS (SELECT DISTINCT line_id, dump_id, line_no, value FROM triple_lines)
SELECT line_id, dump_id, line_no, value,
       CAST(len(regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS pieces
FROM lines WHERE len(regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+')) < 3
