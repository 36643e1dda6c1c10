-- Per local day, page and block: impressions, deepest position, distinct tracks.
SELECT day, page_id, block_id,
       CAST(sum(count_event) AS BIGINT) AS impressions,
       CAST(max(max_position) AS INTEGER) AS max_position,
       count(DISTINCT track_id) AS tracks
FROM serving_rollup GROUP BY day, page_id, block_id
