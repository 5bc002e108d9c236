-- Letter shares with tab-separated report lines, rounded half up from the shortest decimal form.
WITH l AS (SELECT lower(ch) AS letter FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT letter, count(*) AS n FROM l GROUP BY letter),
     t AS (SELECT letter, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM c),
     f AS (SELECT letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t)
SELECT letter, n, total, pct,
       letter || chr(9) || CAST(round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(38, 2)) || '%' AS line
FROM f
