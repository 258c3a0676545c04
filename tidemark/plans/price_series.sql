-- The busiest asset's stored price from 01:00 to 02:00 UTC.
SELECT event_time, price FROM event_history
WHERE id = 'aurelion'
  AND event_time >= TIMESTAMPTZ '2026-03-02 01:00:00+00'
  AND event_time < TIMESTAMPTZ '2026-03-02 02:00:00+00'
