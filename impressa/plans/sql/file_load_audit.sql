-- Every known log file: in the folder, archived, times loaded, and whether it was rewritten after its last load.
WITH commits AS (SELECT batch_id, min(committed_at) AS committed_at FROM batch_commits GROUP BY batch_id),
loads AS (
    SELECT file_name, count(DISTINCT batch_id) AS loads, max(committed_at) AS loaded_at
    FROM batch_manifests JOIN commits USING (batch_id) GROUP BY file_name
),
written AS (
    SELECT file_name, max(stamp) AS written_at
    FROM (SELECT name AS file_name, modified_at AS stamp FROM landing_files UNION ALL SELECT file_name, arrived_at FROM batch_manifests)
    WHERE suffix(file_name, '.json.gz')
    GROUP BY file_name
)
SELECT w.file_name, w.file_name IN (SELECT name FROM landing_files) AS in_folder,
    w.file_name IN (SELECT source || '.json.gz' FROM archive_rows) AS archived,
    coalesce(l.loads, 0) AS loads, l.loaded_at, w.written_at, coalesce(w.written_at > l.loaded_at, false) AS changed
FROM written w LEFT JOIN loads l USING (file_name)
