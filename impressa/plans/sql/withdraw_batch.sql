-- The serving table without the loaded batch that has the greatest id.
WITH loaded AS (SELECT DISTINCT batch_id FROM batch_commits),
gone AS (SELECT max(batch_id) AS batch_id FROM rollup_partials WHERE batch_id IN (FROM loaded)),
kept AS (
    SELECT date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event FROM serving_rollup
    UNION ALL
    SELECT date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event FROM rollup_partials
    WHERE batch_id IN (FROM loaded) AND batch_id NOT IN (FROM gone)
)
SELECT date, track_id, page_id, search_term, block_id, region, platform,
    coalesce(max(max_position), 0)::INTEGER AS max_position, sum(count_event)::BIGINT AS count_event,
    CAST(make_timestamp(epoch_us(date) + 25200000000) AS DATE) AS day
FROM kept
GROUP BY date, track_id, page_id, search_term, block_id, region, platform
