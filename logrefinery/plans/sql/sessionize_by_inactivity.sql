-- Reference: sessions from a 30-minute inactivity gap per customer; appended to app_events.sql.
, ordered AS (
    SELECT customerid, cs_sessionid, clientcreationdate AS t,
           lag(clientcreationdate) OVER (PARTITION BY customerid ORDER BY clientcreationdate) AS prev_t
    FROM dedup WHERE clientcreationdate IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_t IS NULL OR t - prev_t > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY customerid ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered
)
SELECT customerid, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       count(DISTINCT cs_sessionid) AS client_sessions
FROM numbered GROUP BY customerid, session_no
