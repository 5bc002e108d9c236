-- Per visible non-empty raw file, 26 letter rows from its letter bytes, NaN shares without any.
WITH v AS (SELECT path, content FROM corpus_blobs WHERE NOT regexp_matches(path, '(^|/)[_.]') AND octet_length(content) > 0),
     b AS (SELECT path, CAST(('0x' || h) AS INTEGER) AS b FROM (SELECT path, unnest(regexp_extract_all(hex(content), '..')) AS h FROM v)),
     c AS (SELECT path, lower(chr(b)) AS letter, count(*) AS n FROM b WHERE b BETWEEN 65 AND 90 OR b BETWEEN 97 AND 122 GROUP BY path, letter),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT v.path, a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n
           FROM (SELECT DISTINCT path FROM v) v CROSS JOIN alphabet a LEFT JOIN c ON c.path = v.path AND c.letter = a.letter),
     t AS (SELECT path, letter, n, CAST(sum(n) OVER (PARTITION BY path) AS BIGINT) AS total FROM d),
     f AS (SELECT path, letter, n, total, CASE WHEN total = 0 THEN CAST('NaN' AS DOUBLE) ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM t)
SELECT path, letter, n, total, pct, CASE WHEN isnan(pct) THEN letter || ': NaN %' ELSE printf('%s: %.6f %%', letter, pct) END AS line FROM f
