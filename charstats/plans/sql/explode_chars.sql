-- One row per code point of every line.
SELECT file, "offset", unnest(regexp_extract_all(text, '(?s).')) AS ch FROM corpus_lines
