-- Dense per-file partials merged: always 26 letters, NaN shares when there is no letter.
WITH l AS (SELECT lower(ch) AS letter FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT letter, count(*) AS n FROM l GROUP BY letter),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM alphabet a LEFT JOIN c USING (letter)),
     t AS (SELECT letter, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM d),
     f AS (SELECT letter, n, total, CASE WHEN total = 0 THEN CAST('NaN' AS DOUBLE) ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM t)
SELECT letter, n, total, pct,
       letter || chr(9) || CASE WHEN isnan(pct) THEN 'NaN'
                                ELSE CAST(CAST(round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(38, 2)) AS VARCHAR) END || '%' AS line
FROM f
