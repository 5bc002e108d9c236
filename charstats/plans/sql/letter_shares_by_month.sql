-- Letter shares per UTC calendar month of the file modification time.
WITH m AS (SELECT CAST(date_trunc('month', timezone('UTC', modified)) AS DATE) AS month, text FROM corpus_lines),
     l AS (SELECT month, lower(ch) AS letter FROM (SELECT month, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM m)),
     c AS (SELECT month, letter, count(*) AS n FROM l GROUP BY month, letter),
     t AS (SELECT month, letter, n, CAST(sum(n) OVER (PARTITION BY month) AS BIGINT) AS total FROM c)
SELECT month, letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
