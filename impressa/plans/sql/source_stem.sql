-- Landing entry stems: the name with its last extension removed twice.
SELECT file_id, name,
       regexp_replace(regexp_replace(name, '^(.*[^.].*?)\.[^.]*$', '\1'), '^(.*[^.].*?)\.[^.]*$', '\1') AS stem
FROM landing_files
