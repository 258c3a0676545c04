-- Every run's top five gainers and losers.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY r, id ORDER BY event_time DESC) AS pick
        FROM {{scheduled_indicators}} AS i
    ) AS l WHERE pick = 1 AND change_5min IS NOT NULL
), ranked AS (
    SELECT 'gainers' AS board, processing_time,
           CAST(row_number() OVER (PARTITION BY r ORDER BY change_5min DESC, id) AS INTEGER) AS "rank",
           id, symbol, change_5min
    FROM latest
    UNION ALL
    SELECT 'losers', processing_time,
           CAST(row_number() OVER (PARTITION BY r ORDER BY change_5min ASC, id) AS INTEGER),
           id, symbol, change_5min
    FROM latest
)
SELECT * FROM ranked WHERE "rank" <= 5
