-- Letter shares of documents per source; a NULL source is a group of its own.
WITH l AS (SELECT source, lower(ch) AS letter FROM (SELECT source, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM documents)),
     c AS (SELECT source, letter, count(*) AS n FROM l GROUP BY source, letter),
     t AS (SELECT source, letter, n, CAST(sum(n) OVER (PARTITION BY source) AS BIGINT) AS total FROM c)
SELECT source, letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
