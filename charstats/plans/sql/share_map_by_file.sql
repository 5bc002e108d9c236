-- Each file's letter shares as one map, keys sorted.
WITH l AS (SELECT file, lower(ch) AS letter FROM (SELECT file, unnest(regexp_extract_all(text, '[A-Za-z]')) AS ch FROM corpus_lines)),
     c AS (SELECT file, letter, count(*) AS n FROM l GROUP BY file, letter),
     t AS (SELECT file, letter, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY file) AS BIGINT) * 100 AS pct FROM c)
SELECT file, map_from_entries(list(struct_pack(k := letter, v := pct) ORDER BY letter)) AS freq FROM t GROUP BY file
