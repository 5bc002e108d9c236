-- Global shares from valid stored partials: 26 letters over the summed totals of all valid shards.
WITH v AS (SELECT DISTINCT shard, attempt, letter, n, total FROM letter_partials
           QUALIFY attempt = max(attempt) OVER (PARTITION BY shard)),
     s AS (SELECT CAST(coalesce(sum(t), 0) AS BIGINT) AS total FROM (SELECT shard, max(total) AS t FROM v GROUP BY shard)),
     c AS (SELECT letter, sum(n) AS n FROM v WHERE letter BETWEEN 'a' AND 'z' AND length(letter) = 1 GROUP BY letter),
     alphabet AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
     d AS (SELECT a.letter, CAST(coalesce(c.n, 0) AS BIGINT) AS n, s.total FROM alphabet a LEFT JOIN c USING (letter) CROSS JOIN s)
SELECT letter, n, total, CASE WHEN total = 0 THEN CAST('NaN' AS DOUBLE) ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM d
