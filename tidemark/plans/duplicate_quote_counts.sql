-- Rows per asset that repeat a quote or a message.
SELECT id, count(*) AS "rows", count(DISTINCT event_time) AS quotes,
       count(event_time) - count(DISTINCT event_time) AS repolls,
       count(event_id) - count(DISTINCT event_id) AS redelivered,
       count(*) - count(event_time) AS no_time
FROM lake_ticks WHERE id IS NOT NULL GROUP BY id
