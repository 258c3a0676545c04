-- Per stored event, the newest quote of its asset that had landed by its ingestion time.
SELECT e.id, e.event_time, e.ingestion_time, max(l.event_time) AS newest_quote,
       CAST(epoch_us(max(l.event_time)) - epoch_us(e.event_time) AS DOUBLE) / 1000000 AS behind_sec
FROM event_history AS e LEFT JOIN lake_ticks AS l ON l.id = e.id AND l.kafka_timestamp <= e.ingestion_time
GROUP BY e.id, e.event_time, e.ingestion_time
