-- Reference: records per event-time source; appended to message_envelopes.sql.
SELECT source, count(*) AS messages, count(*) FILTER (WHERE chosen IS NOT NULL AND parsed_ts IS NULL) AS unparseable
FROM timed2 GROUP BY source
