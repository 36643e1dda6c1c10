-- The run ledger after recording every request: each distinct (dt, dag_id) once.
SELECT DISTINCT dt, dag_id FROM (
  SELECT dt, dag_id FROM run_ledger UNION ALL SELECT dt, dag_id FROM run_requests
)
