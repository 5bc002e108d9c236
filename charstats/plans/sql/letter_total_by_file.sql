-- The number of ASCII letters of each file, 0 for files without letters.
SELECT file, CAST(coalesce(sum(length(regexp_replace(text, '[^A-Za-z]+', '', 'g'))), 0) AS BIGINT) AS total
FROM corpus_lines GROUP BY file
