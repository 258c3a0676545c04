-- Per scheduled run, its deduplicated ticks per freshness status.
WITH seen AS (
    SELECT l.*, runs.as_of
    FROM lake_ticks AS l
    JOIN {{scheduled_runs}} AS runs
      ON l.kafka_timestamp <= runs.as_of AND l.event_time >= runs.as_of - INTERVAL 20 MINUTE
    WHERE l.id IS NOT NULL
), picked AS (
    SELECT as_of, id, event_time FROM seen
    GROUP BY as_of, id, event_time
), graded AS (
    SELECT as_of, CAST(floor(epoch(as_of)) AS BIGINT) - CAST(floor(epoch(event_time)) AS BIGINT) AS lateness
    FROM picked
)
SELECT as_of AS processing_time,
       count(*) FILTER (WHERE lateness <= 420) AS fresh,
       count(*) FILTER (WHERE lateness > 420 AND lateness <= 1020) AS late,
       count(*) FILTER (WHERE lateness > 1020) AS too_late,
       count(*) AS ticks
FROM graded GROUP BY as_of
