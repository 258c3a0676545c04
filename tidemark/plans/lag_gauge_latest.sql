-- Last reported consumer lag per topic partition.
WITH s AS (
    SELECT list_sort(map_entries(labels))::VARCHAR AS series, labels, ts, value
    FROM metric_samples
    WHERE metric = 'spark_kafka_lag' AND value IS NOT NULL AND NOT isnan(value)
), k AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts DESC, value DESC) AS pick FROM s
)
SELECT labels['instance'] AS instance, labels['topic'] AS topic, labels['partition'] AS "partition", ts, value FROM k WHERE pick = 1
