-- Reference: one typed row per envelope id with a transaction object; appended to message_envelopes.sql.
, firsts AS (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn
    FROM inner_msg WHERE txn IS NOT NULL AND msg_id IS NOT NULL
)
SELECT msg_id, json_extract_string(term, '$.id') AS terminal_id, json_extract_string(term, '$.branch') AS branch,
       json_extract_string(txn, '$.id') AS txn_id, json_extract_string(txn, '$.type') AS txn_type,
       json_extract_string(txn, '$.currency') AS currency, json_extract_string(txn, '$.step') AS step,
       TRY_CAST(json_extract_string(txn, '$.amount') AS DOUBLE) AS amount,
       TRY_CAST(regexp_extract(json_extract_string(txn, '$.timestamp'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                regexp_extract(json_extract_string(txn, '$.timestamp'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
                substr(regexp_extract(json_extract_string(txn, '$.timestamp'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
                AS TIMESTAMP) AS txn_ts,
       level
FROM firsts WHERE rn = 1
