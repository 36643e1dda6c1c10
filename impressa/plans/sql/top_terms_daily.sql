-- Per local day, the ten search terms with the most impressions (ties: smaller term first).
WITH t AS (
  SELECT day, search_term, CAST(sum(count_event) AS BIGINT) AS impressions
  FROM serving_rollup
  WHERE day IS NOT NULL AND search_term IS NOT NULL AND search_term <> ''
  GROUP BY day, search_term
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY impressions DESC, search_term COLLATE "binary" ASC) AS INTEGER) AS rank
  FROM t
)
SELECT day, rank, search_term, impressions FROM r WHERE rank <= 10
