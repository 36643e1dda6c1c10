-- Serving rows that batches committed from 2024-08-25 UTC on have added or changed.
WITH commits AS (SELECT batch_id, min(committed_at) AS committed_at FROM batch_commits GROUP BY batch_id),
parts AS (
    SELECT date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event, true AS old FROM serving_rollup
    UNION ALL
    SELECT date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event,
        committed_at < TIMESTAMPTZ '2024-08-25 00:00:00+00'
    FROM rollup_partials JOIN commits USING (batch_id)
),
merged AS (
    SELECT date, track_id, page_id, search_term, block_id, region, platform,
        coalesce(max(max_position), 0)::INTEGER AS max_position, sum(count_event)::BIGINT AS count_event,
        coalesce(max(max_position) FILTER (old), 0)::INTEGER AS old_position, sum(count_event) FILTER (old) AS old_count
    FROM parts GROUP BY ALL
)
SELECT date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event,
    CAST(make_timestamp(epoch_us(date) + 25200000000) AS DATE) AS day,
    CASE WHEN old_count IS NULL THEN 'insert' ELSE 'update' END AS change
FROM merged
WHERE old_count IS NULL OR old_count <> count_event OR old_position <> max_position
