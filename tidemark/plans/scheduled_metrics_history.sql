-- The metrics table after the hour of runs, each tick as its first run computed it.
SELECT id, event_time, price, price_1min_ago, price_5min_ago, change_1min, change_5min, sma, volatility
FROM (
    SELECT *, row_number() OVER (PARTITION BY id, event_time ORDER BY r) AS pick
    FROM {{scheduled_indicators}} AS i
) AS m WHERE pick = 1
