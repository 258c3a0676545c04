-- One metadata row per non-null event id of the run's kept ticks.
SELECT event_id, processing_time, run_id, lateness_sec, ingestion_delay_sec, data_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY id, event_time) AS pick
    FROM {{run_ticks}} AS r WHERE event_id IS NOT NULL
) AS m WHERE pick = 1
