-- Reference: staged texts are the valid landed lines, byte for byte; appended to app_events.sql.
SELECT log_text FROM valid
