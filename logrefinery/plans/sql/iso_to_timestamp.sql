-- Reference: wall-clock creation and enter times; appended to line_objects.sql.
SELECT path, line_no, created_parsed AS created,
    TRY_CAST(regexp_extract(json_extract_string(attr_j, '$.enterTime'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
             regexp_extract(json_extract_string(attr_j, '$.enterTime'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
             substr(regexp_extract(json_extract_string(attr_j, '$.enterTime'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
             AS TIMESTAMP) AS entered
FROM t
