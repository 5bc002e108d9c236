-- Shares as (100 * n) / total, with tuple lines and six-decimal console lines.
WITH l AS (SELECT lower(ch) AS letter FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT letter, count(*) AS n FROM l GROUP BY letter),
     t AS (SELECT letter, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM c),
     f AS (SELECT letter, n, total, CAST(n AS DOUBLE) * 100 / total AS pct FROM t)
SELECT letter, n, total, pct,
       '(''' || letter || ''', ' || CAST(pct AS VARCHAR) || ')' AS tuple_line,
       printf('%s: %.6f %%', letter, pct) AS console_line
FROM f
