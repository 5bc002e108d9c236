-- Per file, all 26 letter counts over the file's distinct lines (a line is its file and offset).
WITH u AS (SELECT DISTINCT file, "offset", text FROM corpus_lines),
     l AS (SELECT file, lower(ch) AS letter FROM (SELECT file, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM u)),
     c AS (SELECT file, letter, count(*) AS n FROM l GROUP BY file, letter),
     files AS (SELECT DISTINCT file FROM corpus_lines),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT f.file, a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n
           FROM files f CROSS JOIN alphabet a LEFT JOIN c ON c.file = f.file AND c.letter = a.letter)
SELECT file, letter, n, CAST(sum(n) OVER (PARTITION BY file) AS BIGINT) AS total FROM d
