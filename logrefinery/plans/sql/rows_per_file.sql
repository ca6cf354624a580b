-- Reference: valid and other lines per gzip file of the main app.
WITH files AS (
    SELECT path FROM drop_files
    WHERE codec = 'gzip'
      AND regexp_matches(path, '^appId=app-mb01/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]+\.gz$')
),
lines AS (SELECT DISTINCT path, line_no, log_text FROM screen_log_lines)
SELECT f.path,
    count(l.line_no) FILTER (WHERE CASE WHEN json_valid(l.log_text) THEN json_type(l.log_text) = 'OBJECT' ELSE false END) AS accepted,
    count(l.line_no) FILTER (WHERE NOT CASE WHEN json_valid(l.log_text) THEN json_type(l.log_text) = 'OBJECT' ELSE false END) AS rejected
FROM files f LEFT JOIN lines l ON f.path = l.path GROUP BY f.path
