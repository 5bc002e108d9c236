-- Letter shares of documents per lang; a NULL lang is a group of its own.
WITH l AS (SELECT lang, lower(ch) AS letter FROM (SELECT lang, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM documents)),
     c AS (SELECT lang, letter, count(*) AS n FROM l GROUP BY lang, letter),
     t AS (SELECT lang, letter, n, CAST(sum(n) OVER (PARTITION BY lang) AS BIGINT) AS total FROM c)
SELECT lang, letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
