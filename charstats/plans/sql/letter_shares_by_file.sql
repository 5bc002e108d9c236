-- Letter shares of each file against its own letter total; only letters seen.
WITH l AS (SELECT file, lower(ch) AS letter FROM (SELECT file, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT file, letter, count(*) AS n FROM l GROUP BY file, letter),
     t AS (SELECT file, letter, n, CAST(sum(n) OVER (PARTITION BY file) AS BIGINT) AS total FROM c)
SELECT file, letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
