-- Distinct quotes per hour and combination of the five places that hold them.
WITH places AS (
    SELECT id, event_time, 'polled' AS place FROM {{polled_quotes}} AS p
    UNION ALL SELECT id, event_time, 'topic' FROM {{parse_tick_records}} AS t
    UNION ALL SELECT id, event_time, 'lake' FROM lake_ticks
    UNION ALL SELECT id, event_time, 'bronze' FROM bronze_ticks
    UNION ALL SELECT id, event_time, 'stored' FROM event_history
), q AS (
    SELECT id, event_time, bool_or(place = 'polled') AS polled, bool_or(place = 'topic') AS in_topic, bool_or(place = 'lake') AS in_lake,
           bool_or(place = 'bronze') AS in_bronze, bool_or(place = 'stored') AS stored
    FROM places WHERE id IS NOT NULL AND event_time IS NOT NULL GROUP BY id, event_time
)
SELECT date_trunc('hour', event_time) AS hour, polled, in_topic, in_lake, in_bronze, stored, count(*) AS quotes
FROM q GROUP BY ALL
