-- Quotes that the topic or an API response holds but the lake doesn't; ids of responses' events are made elsewhere.
WITH landed AS (SELECT id, event_time FROM {{lake_repair}} AS l),
sent AS (
    SELECT t.*, r.topic FROM {{parse_tick_records}} AS t JOIN tick_records AS r USING ("partition", "offset")
), lost AS (
    SELECT 0 AS source, kafka_timestamp AS seen, "partition" AS a, "offset" AS b, topic, * EXCLUDE (topic, event_date) FROM sent
    UNION ALL BY NAME
    SELECT 1 AS source, fetched_at AS seen, poll_id AS a, position AS b, event_time, fetched_at AS producer_time, id, symbol, current_price,
           market_cap, total_volume, high_24h, low_24h, last_updated FROM {{polled_quotes}} AS p
), picked AS (
    SELECT *, row_number() OVER (PARTITION BY id, event_time ORDER BY source, seen, a, b, topic) AS pick
    FROM lost AS x WHERE id IS NOT NULL AND event_time IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM landed AS l WHERE l.id = x.id AND l.event_time = x.event_time)
)
SELECT event_time, producer_time, id, symbol, current_price, market_cap, total_volume, high_24h, low_24h, last_updated,
       kafka_timestamp, "partition", "offset", CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM picked WHERE pick = 1
