-- Lag of each query's newest batch with a known total, with colour bands.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY "timestamp" DESC, batch_id DESC) AS pick
        FROM {{total_lag}} AS t WHERE total_lag IS NOT NULL
    ) AS ranked WHERE pick = 1
)
SELECT l.query_name, l.query_id, 'partition' AS scope, l."partition", l.lag AS value,
       CASE WHEN l.lag >= 80 THEN 'red' WHEN l.lag >= 0 THEN 'green' END AS band
FROM {{partition_lag}} AS l
JOIN cur ON l.query_id = cur.query_id AND l.run_id = cur.run_id AND l.batch_id = cur.batch_id
UNION ALL
SELECT query_name, query_id, 'total', CAST(NULL AS INTEGER), total_lag,
       CASE WHEN total_lag >= 100 THEN 'dark-red' WHEN total_lag >= 99 THEN '#EAB839'
            WHEN total_lag >= 0 THEN 'green' END
FROM cur
