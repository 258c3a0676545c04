-- Per asset, gaps between consecutive deduplicated quotes by size.
WITH q AS (SELECT id, event_time FROM {{dedup_lake_quotes}} AS d),
g AS (
    SELECT id, (epoch_us(lead(event_time) OVER (PARTITION BY id ORDER BY event_time))
                - epoch_us(event_time)) / 1000000.0 AS gap
    FROM q
)
SELECT id,
       CASE WHEN gap <= 1 THEN '<=1s' WHEN gap <= 10 THEN '<=10s' WHEN gap <= 60 THEN '<=60s'
            WHEN gap <= 600 THEN '<=600s' ELSE '>600s' END AS bucket,
       count(*) AS gaps
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
