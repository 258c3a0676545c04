-- Per polled quote, the first topic record of the next ten minutes that carries it.
SELECT q.poll_id, q.position, q.id, q.event_time, q.fetched_at, min(t.kafka_timestamp) AS arrived_at,
       CAST(floor((epoch_us(min(t.kafka_timestamp)) - epoch_us(q.fetched_at)) / 1000) AS BIGINT) AS delay_ms
FROM {{polled_quotes}} AS q LEFT JOIN {{parse_tick_records}} AS t
  ON t.id = q.id AND t.event_time = q.event_time AND t.kafka_timestamp BETWEEN q.fetched_at AND q.fetched_at + INTERVAL 10 MINUTES
GROUP BY q.poll_id, q.position, q.id, q.event_time, q.fetched_at
