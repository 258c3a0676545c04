-- Unbroken runs of quotes 5 % or more above the lowest, or below the highest, price of the 5 minutes before.
WITH q AS (
    SELECT id, event_time, current_price AS price,
           min(current_price) OVER w AS low, max(current_price) OVER w AS high
    FROM {{dedup_lake_quotes}} AS d WHERE isfinite(current_price) AND current_price > 0
    WINDOW w AS (PARTITION BY id ORDER BY event_time RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND CURRENT ROW)
), p AS (
    SELECT id, event_time, 'up' AS direction, round(CAST(CAST((price - low) / low * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS pct FROM q
    UNION ALL
    SELECT id, event_time, 'down', round(CAST(CAST((high - price) / high * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) FROM q
), g AS (
    SELECT *, count(*) FILTER (WHERE pct < 5) OVER (PARTITION BY id, direction ORDER BY event_time) AS run FROM p
)
SELECT id, direction, min(event_time) AS started, max(event_time) AS ended, count(*) AS quotes, CAST(max(pct) AS DOUBLE) AS peak_pct
FROM g WHERE pct >= 5 GROUP BY id, direction, run
