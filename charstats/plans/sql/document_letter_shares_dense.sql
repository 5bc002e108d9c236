-- All 26 letters of every document, zeros included.
WITH l AS (SELECT doc_id, lower(ch) AS letter FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM documents)),
     c AS (SELECT doc_id, letter, count(*) AS n FROM l GROUP BY doc_id, letter),
     docs AS (SELECT DISTINCT doc_id FROM documents),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT f.doc_id, a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n
           FROM docs f CROSS JOIN alphabet a LEFT JOIN c ON c.doc_id = f.doc_id AND c.letter = a.letter),
     t AS (SELECT doc_id, letter, n, CAST(sum(n) OVER (PARTITION BY doc_id) AS BIGINT) AS total FROM d)
SELECT doc_id, letter, n, total, CASE WHEN total = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM t
