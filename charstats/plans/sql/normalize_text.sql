-- The four normalised forms of every line.
SELECT file, "offset",
       regexp_replace(text, '[^A-Za-z]+', '', 'g') AS letters,
       lower(regexp_replace(text, '[^A-Za-z]+', '', 'g')) AS folded,
       regexp_replace(text, '[^\x00-\x7F]+', '', 'g') AS ascii,
       regexp_replace(lower(text), '[^a-z]+', '', 'g') AS unicode_folded
FROM corpus_lines
