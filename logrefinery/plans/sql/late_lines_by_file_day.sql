-- Reference: lines whose client day precedes their file's day; appended to line_objects.sql.
SELECT d.app_id, d.file_day, substr(v.created_text, 1, 10) AS tarih, count(*) AS rows
FROM v JOIN drop_files d ON v.path = d.path
WHERE d.codec = 'gzip' AND TRY_CAST(substr(v.created_text, 1, 10) AS DATE) < d.file_day
GROUP BY ALL
