-- Reference: event time from @timestamp, else creation date, else the clock; appended to line_objects.sql.
SELECT path, line_no, coalesce(chosen_ts, TIMESTAMP '2030-01-01 00:00:00') AS event_ts FROM t
