-- Reference: event time and its source per accepted record; appended to message_envelopes.sql.
SELECT kafka_partition, kafka_offset, coalesce(parsed_ts, TIMESTAMP '2030-01-01 00:00:00') AS event_ts, source FROM timed2
