-- Reference: arrival lag per client day (creation instant with offset to receipt); appended to app_events.sql.
, lags AS (
    SELECT tarih, received_ms - epoch_ms(TRY_CAST(regexp_extract(created_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})', 1) ||
               substr(regexp_extract(created_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})', 2), 1, 4) ||
               replace(regexp_extract(created_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})', 3), 'Z', '+00:00') AS TIMESTAMPTZ)) AS lag_ms
    FROM dedup
)
SELECT tarih, count(*) AS events, quantile_disc(lag_ms, 0.5) AS median_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late_events
FROM lags WHERE lag_ms IS NOT NULL GROUP BY tarih
