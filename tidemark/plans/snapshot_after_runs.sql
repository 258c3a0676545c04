-- The snapshot of the last run that read any row.
WITH last_read AS (
    SELECT max(runs.r) AS r
    FROM lake_ticks AS l
    JOIN {{scheduled_runs}} AS runs
      ON l.kafka_timestamp <= runs.as_of AND l.event_time >= runs.as_of - INTERVAL 20 MINUTE
), latest AS (
    SELECT i.*, row_number() OVER (PARTITION BY i.id ORDER BY i.event_time DESC) AS pick
    FROM {{scheduled_indicators}} AS i JOIN last_read ON i.r = last_read.r
)
SELECT id, symbol, price, change_1min, change_5min, sma, volatility, event_time
FROM latest WHERE pick = 1
