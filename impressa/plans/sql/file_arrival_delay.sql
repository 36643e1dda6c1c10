-- Minutes between each landing file's slot (local UTC+7 minute in its name) and its arrival.
WITH s AS (
  SELECT file_id, name, modified_at,
         regexp_extract(name, '([0-9]{8})_([0-9]{4})', 0) AS tok
  FROM landing_files
), p AS (
  SELECT *, try_strptime(tok, '%Y%m%d_%H%M') AS local_slot FROM s WHERE tok <> ''
), v AS (
  SELECT *, epoch_us(local_slot) - 25200000000 AS slot_us FROM p
  WHERE local_slot IS NOT NULL AND strftime(local_slot, '%Y%m%d_%H%M') = tok
)
SELECT file_id, name, make_timestamptz(slot_us) AS slot_at,
       CAST(floor((epoch_us(modified_at) - slot_us) / 60000000.0) AS BIGINT) AS delay_minutes
FROM v
