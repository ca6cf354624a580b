-- Reference: creation time parsed per row, the fixed clock otherwise; appended to line_objects.sql.
SELECT path, line_no, coalesce(created_parsed, TIMESTAMP '2030-01-01 00:00:00') AS parsed FROM t
