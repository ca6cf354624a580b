-- Reference: scalar values at JSON paths of every distinct line; appended to line_objects.sql.
SELECT path, line_no,
    CASE WHEN valid THEN json_extract_string(log_text, '$.attributes.viewId') END AS view_id,
    CASE WHEN valid THEN json_extract_string(log_text, '$.clientSession.startDateTime') END AS started,
    CASE WHEN valid THEN json_extract_string(log_text, '$.customerId') END AS customer
FROM flagged
