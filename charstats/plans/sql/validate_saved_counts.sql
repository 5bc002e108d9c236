-- The saved lines that are not well-formed, exactly as stored.
WITH s AS (SELECT path, line, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM saved_counts),
     p AS (SELECT path, line, string_split(l, chr(9)) AS parts FROM s)
SELECT path, line FROM p
WHERE NOT (len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL)
