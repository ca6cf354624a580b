-- Hourly terminal counts as a CTE `hourly`; appended to message_envelopes.sql.
, firsts AS (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn
    FROM inner_msg WHERE msg_id IS NOT NULL
),
hourly AS (
    SELECT msg_key AS terminal, date_trunc('hour', broker_ts) AS hour, count(*) AS messages,
           count(*) FILTER (WHERE level = 'ERROR') AS errors,
           coalesce(sum(TRY_CAST(json_extract_string(txn, '$.amount') AS DOUBLE))
                    FILTER (WHERE json_extract_string(txn, '$.type') = 'WITHDRAWAL'), 0.0) AS withdrawn
    FROM firsts WHERE rn = 1 GROUP BY msg_key, date_trunc('hour', broker_ts)
)
