-- Reference: tracked lines of the app's landed files; appended to app_events.sql.
SELECT path, line_no, eventdisplayname FROM tracked
