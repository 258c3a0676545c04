-- Records repeating an event id an earlier record already carried.
WITH p AS (
    SELECT r."partition", r."offset", r."timestamp", r.value, x.event_id
    FROM tick_records AS r
    JOIN {{parse_tick_records}} AS x ON r."partition" = x."partition" AND r."offset" = x."offset"
    WHERE x.event_id IS NOT NULL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") AS n,
           first_value("partition") OVER w AS first_partition,
           first_value("offset") OVER w AS first_offset,
           first_value("timestamp") OVER w AS first_ts,
           first_value(value) OVER w AS first_value
    FROM p
    WINDOW w AS (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT "partition", "offset", "timestamp", event_id, first_partition, first_offset,
       CAST(floor((epoch_us("timestamp") - epoch_us(first_ts)) / 1000) AS BIGINT) AS delay_ms,
       value = first_value AS same_value
FROM o WHERE n > 1
