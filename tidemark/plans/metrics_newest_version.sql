-- Each tick's indicators from the last run that computed them.
SELECT id, event_time, price, price_1min_ago, price_5min_ago, change_1min, change_5min, sma,
       volatility, processing_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY id, event_time ORDER BY r DESC) AS pick
    FROM {{scheduled_indicators}} AS i
) AS m WHERE pick = 1
