-- Shared prefix of the refine reference queries (DuckDB dialect): the app's
-- landed lines, their top-level and nested leaves, and the dedup rank.
WITH files AS (
    SELECT path FROM drop_files
    WHERE codec = 'gzip'
      AND regexp_matches(path, '^appId=app-mb01/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]+\.gz$')
),
lines AS (
    SELECT DISTINCT l.path, l.line_no, l.log_text
    FROM screen_log_lines l JOIN files f ON l.path = f.path
),
valid AS MATERIALIZED (
    SELECT * FROM lines WHERE CASE WHEN json_valid(log_text) THEN json_type(log_text) = 'OBJECT' ELSE false END
),
top AS MATERIALIZED (
    SELECT path, line_no, log_text,
        json_extract_string(log_text, '$.customerId') AS customerid,
        json_extract_string(log_text, '$.eventId') AS eventid,
        json_extract_string(log_text, '$._eventName') AS eventname,
        json_extract_string(log_text, '$._eventDisplayName') AS eventdisplayname,
        json_extract_string(log_text, '$.receivedAt') AS receivedat,
        json_extract_string(log_text, '$.clientCreationDate') AS created_text,
        CASE WHEN json_type(log_text, '$.attributes') = 'OBJECT' THEN json_extract(log_text, '$.attributes') END AS attr_j,
        CASE WHEN json_type(log_text, '$.clientSession') = 'OBJECT' THEN json_extract(log_text, '$.clientSession') END AS sess_j,
        CASE WHEN json_type(log_text, '$.deviceProperty') = 'OBJECT' THEN json_extract(log_text, '$.deviceProperty') END AS dev_j
    FROM valid
),
tracked AS (
    SELECT *, substr(created_text, 1, 10) AS tarih,
        CASE WHEN regexp_matches(receivedat, '^-?[0-9]{1,16}$') THEN TRY_CAST(receivedat AS BIGINT) END AS received_ms
    FROM top
    WHERE customerid IS NOT NULL
      AND eventdisplayname IN ('viewStop', 'clientSessionStop', 'buttonClick', 'pushNotificationTapped', 'inappMessageClose')
),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(json_extract_string(attr_j, '$.duration'), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$')
             THEN TRY_CAST(json_extract_string(attr_j, '$.duration') AS DOUBLE) END AS atr_duration,
        TRY_CAST(regexp_extract(json_extract_string(attr_j, '$.enterTime'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                 regexp_extract(json_extract_string(attr_j, '$.enterTime'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
                 substr(regexp_extract(json_extract_string(attr_j, '$.enterTime'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
                 AS TIMESTAMP) AS atr_entertime,
        TRY_CAST(regexp_extract(json_extract_string(attr_j, '$.exitTime'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                 regexp_extract(json_extract_string(attr_j, '$.exitTime'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
                 substr(regexp_extract(json_extract_string(attr_j, '$.exitTime'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
                 AS TIMESTAMP) AS atr_exittime,
        json_extract_string(attr_j, '$.viewClass') AS atr_viewclass,
        json_extract_string(attr_j, '$.viewId') AS atr_viewid,
        json_extract_string(attr_j, '$.viewLabel') AS atr_viewlabel,
        json_extract_string(attr_j, '$._viewDisplayName') AS atr_viewdisplayname,
        json_extract_string(attr_j, '$.className') AS atr_classname,
        json_extract_string(attr_j, '$.label') AS atr_label,
        json_extract_string(attr_j, '$.componentId') AS atr_componentid,
        json_extract_string(attr_j, '$.dataroidEventKey_string') AS push_event_key,
        json_extract_string(attr_j, '$._inappMessageName') AS inapp_message_name,
        TRY_CAST(regexp_extract(created_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
                 regexp_extract(created_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) ||
                 substr(regexp_extract(created_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', 1), 1, 4)
                 AS TIMESTAMP) AS clientcreationdate,
        CASE WHEN regexp_matches(json_extract_string(sess_j, '$.duration'), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$')
             THEN TRY_CAST(json_extract_string(sess_j, '$.duration') AS DOUBLE) END AS cs_duration,
        json_extract_string(sess_j, '$.sessionId') AS cs_sessionid,
        CASE WHEN regexp_matches(json_extract_string(sess_j, '$.startDateTime'), '^-?[0-9]{1,16}$')
             THEN strftime(make_timestamp(TRY_CAST(json_extract_string(sess_j, '$.startDateTime') AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S.%g') END AS cs_startdatetime,
        CASE WHEN regexp_matches(json_extract_string(sess_j, '$.stopDateTime'), '^-?[0-9]{1,16}$')
             THEN strftime(make_timestamp(TRY_CAST(json_extract_string(sess_j, '$.stopDateTime') AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S.%g') END AS cs_stopdatetime,
        json_extract_string(dev_j, '$.platform') AS dp_platform,
        json_extract_string(dev_j, '$.appVersionName') AS dp_appversionname
    FROM tracked
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tarih, customerid, eventid
                                 ORDER BY received_ms ASC NULLS LAST, log_text ASC) AS rn
    FROM typed
),
dedup AS MATERIALIZED (SELECT * FROM ranked WHERE rn = 1)
