-- Average and worst send-to-store delay per run.
SELECT ingestion_time, count(*) AS events, avg(d) AS avg_delay_sec, max(d) AS max_delay_sec
FROM (
    SELECT ingestion_time,
           CAST(floor(epoch(ingestion_time)) AS BIGINT) - CAST(floor(epoch(producer_time)) AS BIGINT) AS d
    FROM event_history
) AS delays GROUP BY ingestion_time
