-- Reference: exact repeats of dated texts per client day; appended to app_events.sql.
, counted AS (
    SELECT log_text, substr(created_text, 1, 10) AS tarih, count(*) AS adet
    FROM top WHERE created_text IS NOT NULL GROUP BY ALL
)
SELECT tarih, sum(adet)::BIGINT AS lines, count(*) AS distinct_texts, count(*) FILTER (WHERE adet > 1) AS repeated_texts,
       (sum(adet) - count(*))::DOUBLE / sum(adet) AS dup_share
FROM counted GROUP BY tarih
