-- Reference: winning session stops with no matching winning view; appended to app_events.sql.
SELECT x.tarih, x.customerid, x.eventid, x.cs_sessionid, x.atr_viewid FROM dedup x
WHERE x.eventdisplayname = 'clientSessionStop'
  AND NOT EXISTS (SELECT 1 FROM dedup y WHERE y.eventdisplayname = 'viewStop'
      AND y.customerid = x.customerid AND y.atr_viewid = x.atr_viewid
      AND y.cs_sessionid = x.cs_sessionid AND y.tarih = x.tarih)
