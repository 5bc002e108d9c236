-- Every character above U+007F, how often it occurs, in how many files, and its rank by count.
WITH chars AS (SELECT file, unnest(regexp_extract_all(text, '[^\x00-\x7F]')) AS ch FROM corpus_lines)
SELECT ch AS "character", unicode(ch) AS code, count(*) AS n, count(DISTINCT file) AS files, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM chars GROUP BY ch
