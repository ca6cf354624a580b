-- Reference: landed rows of the main app per event minute; appended to app_events.sql.
, timed AS (
    SELECT coalesce(TRY_CAST(regexp_extract(coalesce(json_extract_string(log_text, '$."@timestamp"'), created_text), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                 regexp_extract(coalesce(json_extract_string(log_text, '$."@timestamp"'), created_text), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) AS TIMESTAMP),
                 TIMESTAMP '2030-01-01 00:00:00') AS ts
    FROM top
)
SELECT strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute, count(*) AS rows
FROM timed GROUP BY ALL
