-- Landing log files whose name carries the token of the run at 2024-08-30 01:40 UTC.
SELECT file_id, name
FROM landing_files
WHERE name LIKE '%.json.gz' AND contains(name, '20240830_0840')
