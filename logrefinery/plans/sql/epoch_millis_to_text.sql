-- Reference: epoch milliseconds rendered as UTC text; appended to line_objects.sql.
SELECT path, line_no,
    CASE WHEN regexp_matches(json_extract_string(sess_j, '$.startDateTime'), '^-?[0-9]{1,16}$')
         THEN strftime(make_timestamp(TRY_CAST(json_extract_string(sess_j, '$.startDateTime') AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S.%g') END AS session_start,
    CASE WHEN regexp_matches(received_text, '^-?[0-9]{1,16}$')
         THEN strftime(make_timestamp(TRY_CAST(received_text AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S.%g') END AS received
FROM v
