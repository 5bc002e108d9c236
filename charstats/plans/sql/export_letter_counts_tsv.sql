-- Letter counts and their total as key<TAB>count lines.
WITH l AS (SELECT lower(ch) AS letter FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT letter AS key, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY letter),
     t AS (SELECT '0' AS key, CAST(coalesce(sum(n), 0) AS BIGINT) AS n FROM c)
SELECT key, n, key || chr(9) || CAST(n AS VARCHAR) AS line FROM (SELECT * FROM c UNION ALL SELECT * FROM t)
