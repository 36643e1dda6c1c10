-- Run requests whose date and job are taken, and the earlier request that took them (null: the ledger had them).
WITH firsts AS (SELECT dt, dag_id, min(request_id) AS first_id FROM run_requests GROUP BY dt, dag_id),
judged AS (
    SELECT r.*, f.first_id, EXISTS (SELECT 1 FROM run_ledger l WHERE l.dt = r.dt AND l.dag_id = r.dag_id) AS held
    FROM run_requests r JOIN firsts f USING (dt, dag_id)
)
SELECT request_id, dt, dag_id, requested_at, CASE WHEN NOT held THEN first_id END AS recorded_by
FROM judged
WHERE held OR request_id <> first_id
