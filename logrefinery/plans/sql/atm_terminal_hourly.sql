-- Reference: per terminal and broker hour; appended to message_envelopes.sql and terminal_hourly_cte.sql.
SELECT * FROM hourly
