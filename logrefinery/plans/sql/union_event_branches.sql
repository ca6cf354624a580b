-- Reference: non-stop winners plus surviving stops; appended to app_events.sql.
SELECT tarih, customerid, eventid, eventdisplayname FROM dedup WHERE eventdisplayname <> 'clientSessionStop'
UNION ALL
SELECT x.tarih, x.customerid, x.eventid, x.eventdisplayname FROM dedup x
WHERE x.eventdisplayname = 'clientSessionStop'
  AND NOT EXISTS (SELECT 1 FROM dedup y WHERE y.eventdisplayname = 'viewStop'
      AND y.customerid = x.customerid AND y.atr_viewid = x.atr_viewid
      AND y.cs_sessionid = x.cs_sessionid AND y.tarih = x.tarih)
