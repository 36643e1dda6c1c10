-- Status of each run request: inserted when its key is new and it is the key's first request.
WITH firsts AS (SELECT dt, dag_id, min(request_id) AS first_id FROM run_requests GROUP BY dt, dag_id),
new_keys AS (
  SELECT f.* FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.dt = f.dt AND l.dag_id = f.dag_id)
)
SELECT r.request_id, r.dt, r.dag_id,
       CASE WHEN r.request_id IN (SELECT first_id FROM new_keys) THEN 'inserted' ELSE 'duplicate' END AS status
FROM run_requests r
