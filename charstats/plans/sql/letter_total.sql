-- The number of ASCII letters in all line text.
SELECT CAST(coalesce(sum(length(regexp_replace(text, '[^A-Za-z]+', '', 'g'))), 0) AS BIGINT) AS total FROM corpus_lines
