-- The events table after the hour of runs, first write winning per quote.
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, event_time ORDER BY r) AS pick
        FROM {{scheduled_kept}} AS k
    ) AS f WHERE pick = 1
)
SELECT event_id, event_time, producer_time, producer_id, id, symbol, price, ingestion_time
FROM event_history
UNION ALL
SELECT f.event_id, f.event_time, f.producer_time, f.producer_id, f.id, f.symbol, f.price, f.processing_time
FROM first AS f
WHERE NOT EXISTS (SELECT 1 FROM event_history AS h WHERE h.id = f.id AND h.event_time = f.event_time)
