-- Pending files, bytes and empty files per slot date in the name.
WITH f AS (
  SELECT l.file_id, l.name, l.size_bytes,
         regexp_replace(regexp_replace(l.name, '^(.*[^.].*?)\.[^.]*$', '\1'), '^(.*[^.].*?)\.[^.]*$', '\1') AS stem,
         regexp_extract(l.name, '([0-9]{8})_([0-9]{4})', 1) AS d8
  FROM landing_files l
  WHERE l.name LIKE '%.json.gz'
), p AS (
  SELECT *, CASE WHEN d8 <> '' AND strftime(try_strptime(d8, '%Y%m%d'), '%Y%m%d') = d8
                 THEN CAST(try_strptime(d8, '%Y%m%d') AS DATE) END AS slot_date
  FROM f WHERE stem NOT IN (SELECT DISTINCT source FROM archive_rows WHERE source IS NOT NULL)
)
SELECT slot_date, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM p GROUP BY slot_date
