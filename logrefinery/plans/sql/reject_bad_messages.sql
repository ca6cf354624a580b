-- Reference: accepted flag per distinct record; appended to message_envelopes.sql.
SELECT kafka_partition, kafka_offset, accepted FROM env
