-- Case-sensitive count of every ASCII character over all line text.
SELECT ch, count(*) AS n FROM (SELECT unnest(regexp_extract_all(text, '(?s)[\x00-\x7F]')) AS ch FROM corpus_lines) GROUP BY ch
