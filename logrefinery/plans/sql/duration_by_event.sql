-- Reference: duration chosen by event type; appended to app_events.sql.
SELECT tarih, customerid, eventid,
       coalesce(CASE WHEN eventdisplayname = 'clientSessionStop' THEN cs_duration ELSE atr_duration END, 0.0) AS duration
FROM dedup
