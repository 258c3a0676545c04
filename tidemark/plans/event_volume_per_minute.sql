-- Stored events per UTC minute of quote time.
SELECT date_trunc('minute', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
       count(*) AS events
FROM event_history GROUP BY 1
