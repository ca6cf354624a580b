-- Reference: valid landed lines carrying a clientCreationDate; appended to app_events.sql.
SELECT path, line_no, log_text FROM top WHERE created_text IS NOT NULL
