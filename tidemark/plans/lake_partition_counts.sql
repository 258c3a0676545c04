-- Rows, assets and time span per date partition of the lake, the unknown date included.
SELECT event_date, count(*) AS "rows", count(DISTINCT id) AS assets,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM lake_ticks GROUP BY event_date
