-- Reference: date, hour and minute keys of the event time; appended to line_objects.sql.
SELECT path, line_no, strftime(coalesce(chosen_ts, TIMESTAMP '2030-01-01 00:00:00'), '%Y-%m-%d') AS date,
       strftime(coalesce(chosen_ts, TIMESTAMP '2030-01-01 00:00:00'), '%H') AS hour,
       strftime(coalesce(chosen_ts, TIMESTAMP '2030-01-01 00:00:00'), '%M') AS minute
FROM t
