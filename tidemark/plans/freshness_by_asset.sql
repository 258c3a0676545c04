-- Stored events per asset that were fresh or late when stored.
WITH g AS (
    SELECT id,
           CAST(floor(epoch(ingestion_time)) AS BIGINT) - CAST(floor(epoch(event_time)) AS BIGINT) <= 420 AS fresh
    FROM event_history
)
SELECT id, count(*) FILTER (WHERE fresh) AS fresh, count(*) FILTER (WHERE NOT fresh) AS late,
       count(*) FILTER (WHERE NOT fresh) / count(*) AS late_share
FROM g GROUP BY id
