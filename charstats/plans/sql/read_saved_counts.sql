-- Well-formed saved key<TAB>count lines as typed rows.
WITH s AS (SELECT path, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM saved_counts),
     f AS (SELECT path, string_split(l, chr(9)) AS parts FROM s),
     p AS (SELECT path, parts[1] AS key, parts[2] AS v, len(parts) AS k FROM f)
SELECT path, key, CAST(v AS BIGINT) AS n FROM p
WHERE k >= 2 AND regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
