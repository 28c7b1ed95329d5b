-- Resources by the words of the anchors that lead to them, with the number of linking resources and the bag rank.
WITH RECURSIVE e AS (SELECT src_id AS src, dst_id AS dst FROM link_edges WHERE dst_id IS NOT NULL),
w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM e),
r(i, id, rank) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM e
  UNION ALL
  SELECT i + 1, dst, sum(rank / deg) * 0.85 + 0.15 FROM r JOIN w ON id = src WHERE i < 10 GROUP BY i, dst),
words AS (SELECT lower(unnest(regexp_extract_all(anchor, '[\p{L}\p{M}\p{Nd}]+'))) AS word, dst_id, src_id
          FROM link_edges WHERE dst_id IS NOT NULL AND anchor IS NOT NULL)
SELECT word, dst_id AS id, count(DISTINCT src_id) AS links, any_value(rank) AS rank
FROM words LEFT JOIN r ON id = dst_id AND i = 10 GROUP BY word, dst_id
