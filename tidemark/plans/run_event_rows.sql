-- The run's kept ticks as event rows.
SELECT event_id, event_time, producer_time, producer_id, id, symbol, price,
       processing_time AS ingestion_time
FROM {{run_ticks}} AS r
