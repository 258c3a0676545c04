-- Per producer, lead of send time over quote time: skewed, stale and spread.
WITH r AS (
    SELECT producer_id, (epoch_us(producer_time) - epoch_us(event_time)) / 1000000.0 AS lead
    FROM lake_ticks
    WHERE producer_id IS NOT NULL AND event_time IS NOT NULL AND producer_time IS NOT NULL
)
SELECT producer_id, count(*) AS "rows", count(*) FILTER (WHERE lead < 0) AS ahead,
       count(*) FILTER (WHERE lead > 600) AS stale, min(lead) AS min_lead_sec,
       avg(lead) AS avg_lead_sec, max(lead) AS max_lead_sec
FROM r GROUP BY producer_id
