-- Letter shares with Unicode lower-casing before the a-z filter.
WITH l AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z]')) AS letter FROM corpus_lines),
     c AS (SELECT letter, count(*) AS n FROM l GROUP BY letter),
     t AS (SELECT letter, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM c)
SELECT letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
