-- Per file: each letter seen beside the file's letter total.
WITH l AS (SELECT file, lower(ch) AS letter FROM (SELECT file, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT file, letter, count(*) AS n FROM l GROUP BY file, letter)
SELECT file AS shard, letter, n, CAST(sum(n) OVER (PARTITION BY file) AS BIGINT) AS total FROM c
