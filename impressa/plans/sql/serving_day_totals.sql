-- Per local day of the serving table: distinct keys, impressions, deepest position.
WITH k AS (
  SELECT day, date, track_id, page_id, search_term, block_id, region, platform,
         sum(count_event) AS n, max(max_position) AS m
  FROM serving_rollup GROUP BY ALL
)
SELECT day, count(*) AS keys, CAST(sum(n) AS BIGINT) AS impressions, CAST(max(m) AS INTEGER) AS max_position
FROM k GROUP BY day
