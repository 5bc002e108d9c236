-- Count of every byte value of all raw files, hidden ones included.
WITH h AS (SELECT unnest(regexp_extract_all(hex(content), '..')) AS h FROM corpus_blobs)
SELECT CAST(('0x' || h) AS INTEGER) AS byte, count(*) AS n FROM h GROUP BY h
