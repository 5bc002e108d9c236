-- Per saved run: summed letter counts over the run's saved total; failed runs have no rows.
WITH s AS (SELECT path, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM saved_counts),
     p AS (SELECT path, string_split(l, chr(9)) AS parts FROM s),
     q AS (SELECT regexp_extract(path, '^(.*)/(out_temp|counts)/[^/]+$', 1) AS run,
                  regexp_matches(path, '/out_temp/part-r-00000$') AS is_total,
                  regexp_matches(path, '/counts/[^/]+$') AS is_counts,
                  parts[1] AS key,
                  CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS n
           FROM p),
     runs AS (SELECT run, bool_or(n IS NULL) AS bad, bool_or(is_total) AS has_total,
                     CAST(sum(CASE WHEN is_total THEN n END) AS BIGINT) AS total FROM q GROUP BY run),
     c AS (SELECT run, key AS letter, CAST(sum(n) AS BIGINT) AS n FROM q WHERE is_counts AND n IS NOT NULL GROUP BY run, key)
SELECT c.run, c.letter, c.n, r.total, CASE WHEN r.total = 0 THEN NULL ELSE CAST(c.n AS DOUBLE) / r.total * 100 END AS pct
FROM c JOIN runs r USING (run) WHERE NOT r.bad AND r.has_total
