-- Each pair of neighbouring ASCII letters with its share of all pairs; pairs overlap.
WITH chars AS (SELECT lower(text[i]) AS a, text[i + 1] AS b, text[i] AS c
               FROM (SELECT text, unnest(range(1, length(text))) AS i FROM (SELECT text FROM corpus_lines WHERE length(text) > 1))),
     pairs AS (SELECT a || lower(b) AS pair, count(*) AS n FROM chars WHERE regexp_full_match(c || b, '[A-Za-z]{2}') GROUP BY 1)
SELECT pair, n, CAST(sum(n) OVER () AS BIGINT) AS total, CAST(n AS DOUBLE) / total * 100 AS pct FROM pairs
