-- Dates between each job's first and last recorded run that have no run.
WITH s AS (SELECT dag_id, min(dt) AS lo, max(dt) AS hi FROM run_ledger GROUP BY dag_id),
d AS (SELECT dag_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dt FROM s)
SELECT dag_id, dt FROM d
EXCEPT
SELECT dag_id, dt FROM run_ledger
