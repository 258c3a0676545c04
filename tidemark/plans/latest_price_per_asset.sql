-- Newest stored price of every asset.
SELECT id, symbol, price, event_time, ingestion_time FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC) AS pick FROM event_history
) AS e WHERE pick = 1
