-- Every run's kept ticks: lake rows landed by the run and inside its lookback.
WITH seen AS (
    SELECT l.*, runs.r, runs.as_of
    FROM lake_ticks AS l
    JOIN {{scheduled_runs}} AS runs
      ON l.kafka_timestamp <= runs.as_of AND l.event_time >= runs.as_of - INTERVAL 20 MINUTE
    WHERE l.id IS NOT NULL
), picked AS (
    SELECT *, row_number() OVER (
        PARTITION BY r, id, event_time
        ORDER BY producer_time ASC NULLS LAST, event_id ASC NULLS LAST, "partition", "offset"
    ) AS pick
    FROM seen
), graded AS (
    SELECT r, event_id, event_time, producer_time, producer_id, id, symbol, current_price AS price,
           as_of AS processing_time, CAST(floor(epoch(as_of)) AS BIGINT) AS run_id,
           CAST(floor(epoch(as_of)) AS BIGINT) - CAST(floor(epoch(event_time)) AS BIGINT) AS lateness_sec,
           CAST(floor(epoch(as_of)) AS BIGINT) - CAST(floor(epoch(producer_time)) AS BIGINT) AS ingestion_delay_sec
    FROM picked WHERE pick = 1
)
SELECT *, CASE WHEN lateness_sec <= 420 THEN 'fresh' ELSE 'late' END AS data_status
FROM graded WHERE lateness_sec <= 1020
