-- Seconds that each batch's files waited for the batch's first commit.
WITH commits AS (SELECT batch_id, min(committed_at) AS committed_at FROM batch_commits GROUP BY batch_id)
SELECT m.batch_id, count(*) AS files, max(c.committed_at) AS committed_at,
    sum(epoch_us(c.committed_at) - epoch_us(m.arrived_at))::DOUBLE / count(*) / 1000000 AS avg_lag_seconds,
    max(epoch_us(c.committed_at) - epoch_us(m.arrived_at)) / 1000000 AS max_lag_seconds
FROM batch_manifests m LEFT JOIN commits c USING (batch_id)
GROUP BY m.batch_id
