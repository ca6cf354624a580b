-- Shared prefix of the line-level reference queries (DuckDB dialect): distinct lines,
-- strict-object validity, and the valid lines.
WITH lines AS (SELECT DISTINCT path, line_no, log_text FROM screen_log_lines),
flagged AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(log_text) THEN json_type(log_text) = 'OBJECT' ELSE false END AS valid FROM lines
),
v AS MATERIALIZED (
    SELECT path, line_no, log_text,
        json_extract_string(log_text, '$.clientCreationDate') AS created_text,
        json_extract_string(log_text, '$."@timestamp"') AS at_ts,
        json_extract_string(log_text, '$.receivedAt') AS received_text,
        CASE WHEN json_type(log_text, '$.attributes') = 'OBJECT' THEN json_extract(log_text, '$.attributes') END AS attr_j,
        CASE WHEN json_type(log_text, '$.clientSession') = 'OBJECT' THEN json_extract(log_text, '$.clientSession') END AS sess_j
    FROM flagged WHERE valid
),
t AS (
    SELECT *,
        TRY_CAST(regexp_extract(coalesce(at_ts, created_text), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                 regexp_extract(coalesce(at_ts, created_text), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
                 substr(regexp_extract(coalesce(at_ts, created_text), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
                 AS TIMESTAMP) AS chosen_ts,
        TRY_CAST(regexp_extract(at_ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                 regexp_extract(at_ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
                 substr(regexp_extract(at_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
                 AS TIMESTAMP) AS at_parsed,
        TRY_CAST(regexp_extract(created_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                 regexp_extract(created_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
                 substr(regexp_extract(created_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
                 AS TIMESTAMP) AS created_parsed
    FROM v
)
