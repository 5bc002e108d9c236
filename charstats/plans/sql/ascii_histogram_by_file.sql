-- Case-sensitive count of every ASCII character in each file's lines.
SELECT file, ch, count(*) AS n
FROM (SELECT file, unnest(regexp_extract_all(text, '(?s)[\x00-\x7F]')) AS ch FROM corpus_lines) GROUP BY file, ch
