-- Every run's indicators over its own kept ticks.
WITH lagged AS (
    SELECT r, processing_time, id, symbol, event_time, price,
           lag(price, 2) OVER w AS price_1min_ago,
           lag(price, 10) OVER w AS price_5min_ago,
           avg(price) OVER f AS sma,
           stddev_samp(price) OVER f AS volatility
    FROM {{scheduled_kept}} AS k
    WINDOW w AS (PARTITION BY r, id ORDER BY event_time),
           f AS (PARTITION BY r, id ORDER BY event_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT r, processing_time, id, symbol, event_time, price, price_1min_ago, price_5min_ago,
       CASE WHEN price_1min_ago <> 0 THEN CAST(round(CAST(CAST((price - price_1min_ago) / price_1min_ago * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS change_1min,
       CASE WHEN price_5min_ago <> 0 THEN CAST(round(CAST(CAST((price - price_5min_ago) / price_5min_ago * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS change_5min,
       sma, volatility
FROM lagged
