WITH s AS (SELECT line_id, run, value, regexp_replace(value, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}-\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM rank_lines),
m AS (SELECT *, regexp_matches(v, '^<<([^>]+)>> <hasRank> "([0-9.]+)" \.') AS ok,
             regexp_extract(v, '^<<([^>]+)>> <hasRank> "([0-9.]+)" \.', 1) AS entity,
             regexp_extract(v, '^<<([^>]+)>> <hasRank> "([0-9.]+)" \.', 2) AS num FROM s),
parsed AS (SELECT line_id, run, entity, CAST(num AS DOUBLE) AS rank FROM m
           WHERE ok AND regexp_full_match(num, '[0-9]+\.?[0-9]*|\.[0-9]+'))
SELECT line_id, run, entity, rank FROM parsed
