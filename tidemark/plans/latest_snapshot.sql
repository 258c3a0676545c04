-- Newest tick of each asset in the run, with its indicators.
WITH i AS (SELECT * FROM {{tick_indicators}} AS x),
s AS (SELECT id, event_time, symbol FROM {{run_ticks}} AS r),
j AS (
    SELECT i.id, s.symbol, i.price, i.change_1min, i.change_5min, i.sma, i.volatility, i.event_time,
           row_number() OVER (PARTITION BY i.id ORDER BY i.event_time DESC) AS pick
    FROM i JOIN s ON i.id = s.id AND i.event_time = s.event_time
)
SELECT id, symbol, price, change_1min, change_5min, sma, volatility, event_time FROM j WHERE pick = 1
