-- Reference: hour of session start, else of client creation, per tracked line; appended to app_events.sql.
SELECT path, line_no, CAST(hour(coalesce(TRY_CAST(cs_startdatetime AS TIMESTAMP), clientcreationdate)) AS INTEGER) AS cs_start_hour
FROM typed
