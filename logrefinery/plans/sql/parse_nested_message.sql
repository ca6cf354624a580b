-- Reference: unwrapped inner message per accepted record; appended to message_envelopes.sql.
SELECT kafka_partition, kafka_offset, CASE WHEN inner_text IS NOT NULL THEN json(inner_text)::VARCHAR END AS parsed_message FROM acc
