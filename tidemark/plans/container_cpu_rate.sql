-- CPU seconds per second of stream-processing containers over the trailing minute.
WITH s AS (
    SELECT list_sort(map_entries(labels))::VARCHAR AS series, any_value(labels) AS labels, ts,
           min(value) AS value
    FROM metric_samples
    WHERE metric = 'container_cpu_usage_seconds_total' AND value IS NOT NULL AND NOT isnan(value)
      AND regexp_full_match(labels['name'], '.*spark.*')
    GROUP BY series, ts
), q AS (
    SELECT series, labels, ts, epoch_us(ts) AS us, value,
           lag(value) OVER w AS prev, lag(epoch_us(ts)) OVER w AS prev_us
    FROM s WINDOW w AS (PARTITION BY series ORDER BY ts)
), j AS (
    SELECT a.series, a.labels, a.ts, a.us,
           (SELECT count(*) FROM q AS b
             WHERE b.series = a.series AND b.us > a.us - 60000000 AND b.us <= a.us) AS n,
           (SELECT min(b.us) FROM q AS b
             WHERE b.series = a.series AND b.us > a.us - 60000000 AND b.us <= a.us) AS first_us,
           (SELECT sum(CASE WHEN b.value >= b.prev THEN b.value - b.prev ELSE b.value END) FROM q AS b
             WHERE b.series = a.series AND b.us <= a.us AND b.prev_us > a.us - 60000000) AS inc
    FROM q AS a
)
SELECT labels['name'] AS name, labels['id'] AS id, ts,
       CASE WHEN n >= 2 THEN coalesce(inc, 0) / ((us - first_us) / 1000000.0) END AS rate
FROM j
