-- Reference: whether each file has a valid line; appended to line_objects.sql.
SELECT path, bool_or(valid) AS wrote FROM flagged GROUP BY path
