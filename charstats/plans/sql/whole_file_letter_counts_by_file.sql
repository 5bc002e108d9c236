-- Per visible file, 26 Unicode-folded letter counts with count lines.
WITH v AS (SELECT file, text FROM corpus_files WHERE NOT regexp_matches(file, '(^|/)[_.]')),
     l AS (SELECT file, unnest(regexp_extract_all(lower(text), '[a-z]')) AS letter FROM v),
     c AS (SELECT file, letter, count(*) AS n FROM l GROUP BY file, letter),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT v.file, a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n
           FROM (SELECT DISTINCT file FROM v) v CROSS JOIN alphabet a LEFT JOIN c ON c.file = v.file AND c.letter = a.letter),
     t AS (SELECT file, letter, n, CAST(sum(n) OVER (PARTITION BY file) AS BIGINT) AS total FROM d),
     f AS (SELECT file, letter, n, total, CASE WHEN total = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM t)
SELECT file, letter, n, total, pct, printf('%s: %.2f%% count: %d', letter, pct, n) AS line FROM f
