-- Reference: typed number fields of valid lines; appended to line_objects.sql.
SELECT path, line_no,
    CASE WHEN regexp_matches(json_extract_string(attr_j, '$.duration'), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$')
         THEN TRY_CAST(json_extract_string(attr_j, '$.duration') AS DOUBLE) END AS duration,
    CASE WHEN regexp_matches(received_text, '^-?[0-9]{1,19}$') THEN TRY_CAST(received_text AS BIGINT) END AS received_ms
FROM v
