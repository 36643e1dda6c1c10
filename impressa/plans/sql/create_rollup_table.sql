-- An existing serving table comes back unchanged.
SELECT date, track_id, page_id, search_term, block_id, region, platform, max_position, count_event, day
FROM serving_rollup
