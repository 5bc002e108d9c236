-- Sparse per-file partials merged per letter: summed counts over the totals of files that hold the letter.
WITH l AS (SELECT file, lower(ch) AS letter FROM (SELECT file, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT file, letter, count(*) AS n FROM l GROUP BY file, letter),
     p AS (SELECT file, letter, n, sum(n) OVER (PARTITION BY file) AS total FROM c),
     m AS (SELECT letter, CAST(sum(n) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total FROM p GROUP BY letter),
     f AS (SELECT letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM m)
SELECT letter, n, total, pct,
       letter || chr(9) || CAST(round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(38, 2)) || '%' AS line
FROM f
