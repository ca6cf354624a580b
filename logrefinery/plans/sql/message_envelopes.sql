-- Shared prefix of the message reference queries (DuckDB dialect): distinct records,
-- envelope validity, the unwrapped inner message and the chosen event time.
WITH recs AS (SELECT DISTINCT * FROM atm_messages),
env AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS accepted
    FROM recs
),
acc AS MATERIALIZED (
    SELECT *,
        json_extract_string(msg_value, '$."@timestamp"') AS outer_ts,
        json_extract_string(msg_value, '$.id') AS msg_id,
        json_extract_string(msg_value, '$.log.level') AS level,
        CASE WHEN json_type(msg_value, '$.message') = 'VARCHAR' THEN
             CASE WHEN json_valid(json_extract_string(msg_value, '$.message')) THEN
                  CASE WHEN json_type(json_extract_string(msg_value, '$.message')) = 'OBJECT'
                       THEN json_extract_string(msg_value, '$.message') END END END AS inner_text
    FROM env WHERE accepted
),
inner_msg AS MATERIALIZED (
    SELECT *,
        CASE WHEN json_type(inner_text, '$.transaction') = 'OBJECT' THEN json_extract(inner_text, '$.transaction') END AS txn,
        CASE WHEN json_type(inner_text, '$.terminal') = 'OBJECT' THEN json_extract(inner_text, '$.terminal') END AS term
    FROM acc
),
timed AS (
    SELECT *, coalesce(outer_ts, json_extract_string(txn, '$.timestamp')) AS chosen,
        CASE WHEN outer_ts IS NOT NULL THEN 'outer'
             WHEN json_extract_string(txn, '$.timestamp') IS NOT NULL THEN 'inner' ELSE 'clock' END AS source
    FROM inner_msg
),
timed2 AS (
    SELECT *,
        TRY_CAST(regexp_extract(chosen, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                 regexp_extract(chosen, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
                 substr(regexp_extract(chosen, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
                 AS TIMESTAMP) AS parsed_ts
    FROM timed
)
