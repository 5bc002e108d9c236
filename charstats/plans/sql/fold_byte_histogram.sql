-- Letter counts from the byte histogram of all raw files.
WITH h AS (SELECT CAST(('0x' || h) AS INTEGER) AS b FROM (SELECT unnest(regexp_extract_all(hex(content), '..')) AS h FROM corpus_blobs))
SELECT lower(chr(b)) AS letter, count(*) AS n FROM h WHERE b BETWEEN 65 AND 90 OR b BETWEEN 97 AND 122 GROUP BY letter
