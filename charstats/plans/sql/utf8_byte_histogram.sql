-- Count of every byte value of the UTF-8 encoding of all line text.
WITH h AS (SELECT unnest(regexp_extract_all(hex(encode(text)), '..')) AS h FROM corpus_lines)
SELECT CAST(('0x' || h) AS INTEGER) AS byte, count(*) AS n FROM h GROUP BY h
