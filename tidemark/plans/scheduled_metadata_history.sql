-- The metadata table after the hour of runs, first write winning per event id.
SELECT event_id, processing_time, run_id, lateness_sec, ingestion_delay_sec, data_status FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY r, id, event_time) AS pick
    FROM {{scheduled_kept}} AS k WHERE event_id IS NOT NULL
) AS m WHERE pick = 1
