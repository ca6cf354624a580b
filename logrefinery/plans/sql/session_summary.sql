-- Reference: per (customer, client session) summary of deduplicated events; appended to app_events.sql.
SELECT customerid, cs_sessionid, count(*) AS events,
       count(*) FILTER (WHERE eventdisplayname = 'viewStop') AS views,
       count(*) FILTER (WHERE eventdisplayname = 'buttonClick') AS clicks,
       bool_or(eventdisplayname = 'clientSessionStop') AS has_stop,
       max(cs_duration) FILTER (WHERE eventdisplayname = 'clientSessionStop') AS session_ms,
       arg_min_null(atr_viewid, (atr_entertime, eventid)) FILTER (WHERE eventdisplayname = 'viewStop' AND atr_entertime IS NOT NULL) AS first_view,
       arg_min_null(atr_viewid, (-epoch_ms(atr_entertime), eventid)) FILTER (WHERE eventdisplayname = 'viewStop' AND atr_entertime IS NOT NULL) AS last_view
FROM dedup WHERE customerid IS NOT NULL AND cs_sessionid IS NOT NULL
GROUP BY customerid, cs_sessionid
