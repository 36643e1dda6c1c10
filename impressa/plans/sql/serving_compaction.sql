-- Base and stored batches after those committed before 25 August are folded into the base, on the days they touch.
WITH settled AS (SELECT batch_id FROM batch_commits GROUP BY batch_id HAVING max(committed_at) < TIMESTAMPTZ '2024-08-25 00:00:00+00'),
rows AS (
    SELECT NULL::BIGINT AS batch_id, true AS base, date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event FROM serving_rollup
    UNION ALL
    SELECT batch_id, batch_id IN (FROM settled), date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event FROM rollup_partials
),
dated AS (SELECT *, CAST(make_timestamp(epoch_us(date) + 25200000000) AS DATE) AS day FROM rows),
touched AS (SELECT DISTINCT coalesce(day, DATE '1900-01-01') AS day FROM dated WHERE base AND batch_id IS NOT NULL)
SELECT NULL::BIGINT AS batch_id, date, track_id, page_id, search_term, block_id, region, platform,
    max(max_position) AS max_position, sum(count_event)::BIGINT AS count_event, day
FROM dated WHERE base AND coalesce(day, DATE '1900-01-01') IN (FROM touched)
GROUP BY date, track_id, page_id, search_term, block_id, region, platform, day
UNION ALL
SELECT batch_id, date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event, day
FROM dated WHERE NOT (base AND coalesce(day, DATE '1900-01-01') IN (FROM touched))
