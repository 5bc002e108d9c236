-- Valid stored partials (latest attempt, copies once) merged per letter over that letter's rows.
WITH v AS (SELECT DISTINCT shard, attempt, letter, n, total FROM letter_partials
           QUALIFY attempt = max(attempt) OVER (PARTITION BY shard)),
     m AS (SELECT letter, CAST(sum(n) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total FROM v
           WHERE letter BETWEEN 'a' AND 'z' AND length(letter) = 1 GROUP BY letter)
SELECT letter, n, total, CASE WHEN total = 0 THEN CAST('NaN' AS DOUBLE) ELSE CAST(n AS DOUBLE) / total * 100 END AS pct FROM m
