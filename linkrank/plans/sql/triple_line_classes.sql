-- Each distinct line in the first shape class that applies.
WITH lines AS (SELECT DISTINCT line_id, dump_id, value FROM triple_lines),
c AS (SELECT dump_id, value, regexp_split_to_array(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p FROM lines)
SELECT dump_id,
       CASE WHEN regexp_full_match(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'blank'
            WHEN starts_with(regexp_replace(value, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '#') THEN 'comment'
            WHEN len(p) < 3 THEN 'short'
            WHEN regexp_matches(value, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'leading_space'
            WHEN starts_with(p[3], '"') THEN 'literal'
            ELSE 'edge' END AS class,
       count(*) AS lines
FROM c GROUP BY 1, 2
