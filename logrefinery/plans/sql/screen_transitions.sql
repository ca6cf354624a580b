-- Reference: consecutive screen pairs within (customer, client session); appended to app_events.sql.
, moves AS (
    SELECT customerid, cs_sessionid,
           lag(atr_viewid) OVER (PARTITION BY customerid, cs_sessionid ORDER BY atr_entertime, eventid NULLS FIRST) AS from_view,
           atr_viewid AS to_view
    FROM dedup
    WHERE eventdisplayname = 'viewStop' AND customerid IS NOT NULL AND cs_sessionid IS NOT NULL
      AND atr_viewid IS NOT NULL AND atr_entertime IS NOT NULL
)
SELECT from_view, to_view, count(*) AS moves, count(DISTINCT (customerid, cs_sessionid)) AS sessions
FROM moves WHERE from_view IS NOT NULL GROUP BY from_view, to_view
