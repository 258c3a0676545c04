-- Event ids per reconciliation status between bronze and lake.
WITH b AS (
    SELECT event_id, current_price, 'bronze' AS side FROM bronze_ticks WHERE event_id IS NOT NULL
    UNION ALL
    SELECT event_id, current_price, 'lake' FROM lake_ticks WHERE event_id IS NOT NULL
), g AS (
    SELECT event_id, bool_or(side = 'lake') AS in_lake, bool_or(side = 'bronze') AS in_bronze,
           count(DISTINCT coalesce(CAST(current_price AS VARCHAR), 'null')) AS variants
    FROM b GROUP BY event_id
)
SELECT CASE WHEN NOT in_bronze THEN 'lake_only' WHEN NOT in_lake THEN 'bronze_only'
            WHEN variants = 1 THEN 'same' ELSE 'differ' END AS status,
       count(*) AS event_ids
FROM g GROUP BY 1
