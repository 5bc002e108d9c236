-- The final merged state: each shard's rows of its highest attempt, each (shard, letter) once.
SELECT DISTINCT shard, attempt, letter, n, total, written FROM letter_partials
QUALIFY attempt = max(attempt) OVER (PARTITION BY shard)
