-- Serving rows merged per null-safe key; null depth becomes 0; day is the UTC+7 date.
SELECT date, track_id, page_id, search_term, block_id, region, platform,
       CAST(coalesce(max(max_position), 0) AS INTEGER) AS max_position,
       CAST(sum(count_event) AS BIGINT) AS count_event,
       CAST(make_timestamp(epoch_us(date) + 25200000000) AS DATE) AS day
FROM serving_rollup
GROUP BY date, track_id, page_id, search_term, block_id, region, platform
