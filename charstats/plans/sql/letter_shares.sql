-- Each ASCII letter's count and percent share of all letters in the corpus lines.
WITH l AS (SELECT lower(ch) AS letter FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT letter, count(*) AS n FROM l GROUP BY letter),
     t AS (SELECT letter, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM c)
SELECT letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
