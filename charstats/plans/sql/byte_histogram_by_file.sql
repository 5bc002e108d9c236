-- Count of every byte value in each raw file.
WITH h AS (SELECT path, unnest(regexp_extract_all(hex(content), '..')) AS h FROM corpus_blobs)
SELECT path, CAST(('0x' || h) AS INTEGER) AS byte, count(*) AS n FROM h GROUP BY path, h
