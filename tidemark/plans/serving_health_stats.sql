-- Stored event count, assets and latest run.
SELECT count(*) AS event_count, count(DISTINCT id) AS assets,
       max(ingestion_time) AS last_ingestion_time,
       CAST(floor(epoch(max(ingestion_time))) AS BIGINT) AS last_run_id
FROM event_history
