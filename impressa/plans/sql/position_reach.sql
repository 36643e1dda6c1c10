-- Per page and block, the smallest positions that 50, 90 and 99 % of the counted archive rows do not exceed.
WITH counted AS (
    SELECT page_id, block_id, try_cast(trim(position, ' ') AS INTEGER) AS position
    FROM archive_rows WHERE regexp_full_match(trim(position, ' '), '[+-]?[0-9]+')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY page_id, block_id ORDER BY position) AS r,
        count(*) OVER (PARTITION BY page_id, block_id) AS n
    FROM counted WHERE position IS NOT NULL
)
SELECT page_id, block_id, count(*) AS impressions,
    min(position) FILTER (r * 100 >= n * 50) AS p50,
    min(position) FILTER (r * 100 >= n * 90) AS p90,
    min(position) FILTER (r * 100 >= n * 99) AS p99
FROM ranked GROUP BY page_id, block_id
