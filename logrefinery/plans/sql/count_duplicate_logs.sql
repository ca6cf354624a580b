-- Reference: exact-text counts per client day of dated lines; appended to app_events.sql.
SELECT log_text, count(*) AS adet, substr(created_text, 1, 10) AS tarih
FROM top WHERE created_text IS NOT NULL GROUP BY log_text, substr(created_text, 1, 10)
