-- Reference: terminal hours far above their 28-day hourly error level; appended to message_envelopes.sql and terminal_hourly_cte.sql.
, inside AS (
    SELECT * FROM hourly WHERE terminal IS NOT NULL
      AND hour >= TIMESTAMP '2025-05-05 00:00:00' AND hour < TIMESTAMP '2025-06-02 00:00:00'
),
stats AS (
    SELECT terminal, sum(errors) / 672.0 AS m,
           sqrt(greatest(sum(errors * errors) / 672.0 - (sum(errors) / 672.0) ^ 2, 0)) AS s
    FROM inside GROUP BY terminal
)
SELECT i.terminal, i.hour, i.errors, s.m AS expected, (i.errors - s.m) / s.s AS z
FROM inside i JOIN stats s USING (terminal)
WHERE i.errors > s.m + 3 * s.s AND i.errors >= 2
