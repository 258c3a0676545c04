-- The busiest asset's price, moving average and volatility from 01:00 to 02:00 UTC.
SELECT event_time, price, sma, volatility FROM {{indicator_backfill}} AS b
WHERE id = 'aurelion'
  AND event_time >= TIMESTAMPTZ '2026-03-02 01:00:00+00'
  AND event_time < TIMESTAMPTZ '2026-03-02 02:00:00+00'
