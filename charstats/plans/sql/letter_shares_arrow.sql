-- Letter shares from the text's UTF-8 bytes: only the bytes of A-Z and a-z are letters.
WITH h AS (SELECT unnest(regexp_extract_all(hex(encode(text)), '..')) AS b FROM corpus_lines),
     l AS (SELECT chr(CAST(97 + (CAST('0x' || b AS INTEGER) - 65) % 32 AS INTEGER)) AS letter FROM h WHERE b BETWEEN '41' AND '5A' OR b BETWEEN '61' AND '7A'),
     c AS (SELECT letter, count(*) AS n FROM l GROUP BY letter),
     t AS (SELECT letter, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM c)
SELECT letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
