-- Candles per asset and UTC minute over priced, deduplicated lake quotes.
SELECT id, date_trunc('minute', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
       arg_min(current_price, event_time) AS open, max(current_price) AS high,
       min(current_price) AS low, arg_max(current_price, event_time) AS close, count(*) AS ticks
FROM {{dedup_lake_quotes}} AS q
WHERE current_price IS NOT NULL AND NOT isnan(current_price)
GROUP BY 1, 2
