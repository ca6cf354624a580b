-- Reference: rejected lines per app, file day and reason; appended to line_objects.sql.
, files AS (SELECT path, app_id, file_day FROM drop_files WHERE codec = 'gzip'),
classified AS (
    SELECT f.app_id, f.file_day, l.valid,
        CASE WHEN l.log_text IS NULL OR trim(l.log_text) = '' THEN 'blank'
             WHEN starts_with(l.log_text, chr(65279)) THEN 'byte_order_mark'
             WHEN NOT regexp_matches(l.log_text, '^[ \t\r\n]*\{') THEN 'not_an_object'
             ELSE 'invalid_json' END AS reason
    FROM flagged l JOIN files f ON l.path = f.path
),
per_day AS (SELECT app_id, file_day, count(*) AS lines FROM classified GROUP BY ALL)
SELECT c.app_id, c.file_day, c.reason, count(*) AS rejected, p.lines
FROM classified c JOIN per_day p USING (app_id, file_day)
WHERE NOT c.valid
GROUP BY c.app_id, c.file_day, c.reason, p.lines
