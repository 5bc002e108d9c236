-- All 26 letters of every file over the highest version of each line; pct 0 without letters.
WITH v AS (SELECT file, line_no, max(version) AS version FROM line_versions GROUP BY file, line_no),
     current AS (SELECT DISTINCT file, line_no, text FROM line_versions JOIN v USING (file, line_no, version)),
     l AS (SELECT file, lower(ch) AS letter FROM (SELECT file, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM current)),
     c AS (SELECT file, letter, count(*) AS n FROM l GROUP BY file, letter),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT f.file, a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n
           FROM (SELECT DISTINCT file FROM v) f CROSS JOIN alphabet a LEFT JOIN c ON c.file = f.file AND c.letter = a.letter),
     t AS (SELECT file, letter, n, CAST(sum(n) OVER (PARTITION BY file) AS BIGINT) AS total FROM d)
SELECT file, letter, n, total, CASE WHEN total = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM t
