-- Letter shares per file and UTC month in which a version of a line was written.
WITH m AS (SELECT file, CAST(date_trunc('month', timezone('UTC', written)) AS DATE) AS month, text FROM line_versions),
     l AS (SELECT file, month, lower(ch) AS letter FROM (SELECT file, month, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM m)),
     c AS (SELECT file, month, letter, count(*) AS n FROM l GROUP BY file, month, letter),
     t AS (SELECT file, month, letter, n, CAST(sum(n) OVER (PARTITION BY file, month) AS BIGINT) AS total FROM c)
SELECT file, month, letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
