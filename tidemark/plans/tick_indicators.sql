-- Per-tick indicators of the run's kept ticks, per asset in time order.
WITH t AS (SELECT * FROM {{run_ticks}} AS r),
lagged AS (
    SELECT id, event_time, price, symbol,
           lag(price, 2) OVER w AS price_1min_ago,
           lag(price, 10) OVER w AS price_5min_ago,
           avg(price) OVER f AS sma,
           stddev_samp(price) OVER f AS volatility
    FROM t
    WINDOW w AS (PARTITION BY id ORDER BY event_time),
           f AS (PARTITION BY id ORDER BY event_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT id, event_time, price, price_1min_ago, price_5min_ago,
       CASE WHEN price_1min_ago <> 0 THEN CAST(round(CAST(CAST((price - price_1min_ago) / price_1min_ago * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS change_1min,
       CASE WHEN price_5min_ago <> 0 THEN CAST(round(CAST(CAST((price - price_5min_ago) / price_5min_ago * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS change_5min,
       sma, volatility
FROM lagged
