-- Per date partition, what merging the lake's newest record per event id into bronze would do.
WITH u AS (
    SELECT event_id, event_date FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS pick
        FROM lake_ticks WHERE event_id IS NOT NULL
    ) AS x WHERE pick = 1
), d AS (
    SELECT event_date FROM bronze_ticks UNION SELECT event_date FROM u
)
SELECT d.event_date,
       (SELECT count(*) FROM bronze_ticks AS b WHERE b.event_date IS NOT DISTINCT FROM d.event_date) AS bronze_rows,
       (SELECT count(*) FROM bronze_ticks AS b WHERE b.event_date IS NOT DISTINCT FROM d.event_date
          AND b.event_id IN (SELECT event_id FROM u)) AS replaced_rows,
       (SELECT count(*) FROM u WHERE u.event_date IS NOT DISTINCT FROM d.event_date) AS update_rows,
       (SELECT count(*) FROM u WHERE u.event_date IS NOT DISTINCT FROM d.event_date
          AND u.event_id NOT IN (SELECT event_id FROM bronze_ticks WHERE event_id IS NOT NULL)) AS inserted_rows,
       (SELECT count(*) FROM bronze_ticks AS b WHERE b.event_date IS NOT DISTINCT FROM d.event_date
          AND b.event_id IN (SELECT event_id FROM u)) > 0
       OR (SELECT count(*) FROM u WHERE u.event_date IS NOT DISTINCT FROM d.event_date) > 0 AS rewritten
FROM d
