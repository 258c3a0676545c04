-- Distinct quotes per asset and minute that ended ten minutes or more before the newest quote.
WITH q AS (
    SELECT DISTINCT id, event_time, date_trunc('minute', event_time) AS minute
    FROM {{parse_tick_records}} AS t WHERE id IS NOT NULL AND event_time IS NOT NULL
)
SELECT id, minute, count(*) AS quotes FROM q
WHERE minute + INTERVAL 11 MINUTES <= (SELECT max(event_time) FROM q) GROUP BY id, minute
