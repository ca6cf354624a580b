-- Reference: validity of every distinct line; appended to line_objects.sql.
SELECT path, line_no, valid FROM flagged
