-- How far behind the running event-time maximum records arrive, bucketed.
WITH p AS (
    SELECT kafka_timestamp AS ts, "partition", "offset", event_time
    FROM {{parse_tick_records}} AS x WHERE event_time IS NOT NULL
), b AS (
    SELECT *, max(event_time) OVER (
        ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS prior FROM p
), s AS (
    SELECT CASE WHEN prior IS NULL THEN 0.0
                ELSE greatest((epoch_us(prior) - epoch_us(event_time)) / 1000000.0, 0.0) END AS behind
    FROM b
)
SELECT CASE WHEN behind = 0 THEN '0' WHEN behind <= 60 THEN '<=60' WHEN behind <= 600 THEN '<=600'
            WHEN behind <= 3600 THEN '<=3600' ELSE '>3600' END AS bucket,
       count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM s GROUP BY 1
