-- Reference: client day as written; appended to line_objects.sql.
SELECT path, line_no, substr(created_text, 1, 10) AS tarih FROM v
