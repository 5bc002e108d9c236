-- Letter shares of conversations per role; a NULL role is a group of its own.
WITH l AS (SELECT role, lower(ch) AS letter FROM (SELECT role, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM conversations)),
     c AS (SELECT role, letter, count(*) AS n FROM l GROUP BY role, letter),
     t AS (SELECT role, letter, n, CAST(sum(n) OVER (PARTITION BY role) AS BIGINT) AS total FROM c)
SELECT role, letter, n, total, CAST(n AS DOUBLE) / total * 100 AS pct FROM t
