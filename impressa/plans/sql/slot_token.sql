-- Local (UTC+7) minute token of each run request time.
SELECT request_id,
       strftime(make_timestamp(epoch_us(requested_at) + 25200000000), '%Y%m%d_%H%M') AS token
FROM run_requests
