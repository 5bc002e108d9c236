-- ASCII letter bytes of all visible raw files folded to letters, as one map of shares.
WITH v AS (SELECT content FROM corpus_blobs WHERE NOT regexp_matches(path, '(^|/)[_.]') AND octet_length(content) > 0),
     b AS (SELECT CAST(('0x' || h) AS INTEGER) AS b FROM (SELECT unnest(regexp_extract_all(hex(content), '..')) AS h FROM v)),
     c AS (SELECT lower(chr(b)) AS letter, count(*) AS n FROM b WHERE b BETWEEN 65 AND 90 OR b BETWEEN 97 AND 122 GROUP BY letter),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM alphabet a LEFT JOIN c USING (letter)),
     t AS (SELECT letter, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM d),
     f AS (SELECT letter, CASE WHEN total = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM t)
SELECT map_from_entries(list(struct_pack(k := letter, v := pct) ORDER BY letter)) AS freq FROM f
