-- Whole visible files, Unicode lower-cased, counted for all 26 letters.
WITH v AS (SELECT text FROM corpus_files WHERE NOT regexp_matches(file, '(^|/)[_.]')),
     l AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z]')) AS letter FROM v),
     c AS (SELECT letter, count(*) AS n FROM l GROUP BY letter),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM alphabet a LEFT JOIN c USING (letter)),
     t AS (SELECT letter, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM d),
     f AS (SELECT letter, n, total, CASE WHEN total = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM t)
SELECT letter, n, total, pct, printf('%s: %.2f%% count: %d', letter, pct, n) AS line FROM f
