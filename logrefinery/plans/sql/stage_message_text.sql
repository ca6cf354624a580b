-- Reference: staged inner JSON of accepted records; appended to message_envelopes.sql.
SELECT json(inner_text)::VARCHAR AS log_text FROM acc WHERE inner_text IS NOT NULL
