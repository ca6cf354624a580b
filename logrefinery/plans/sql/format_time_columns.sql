-- Reference: second-precision time texts; appended to line_objects.sql.
SELECT path, line_no, strftime(coalesce(chosen_ts, TIMESTAMP '2030-01-01 00:00:00'), '%Y-%m-%d %H:%M:%S') AS timestamp_str,
       coalesce(strftime(at_parsed, '%Y-%m-%d %H:%M:%S'), '') AS at_timestamp_str
FROM t
