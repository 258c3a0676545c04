-- Last memory reading of each stream-processing container.
WITH s AS (
    SELECT list_sort(map_entries(labels))::VARCHAR AS series, labels, ts, value
    FROM metric_samples
    WHERE metric = 'container_memory_usage_bytes' AND value IS NOT NULL AND NOT isnan(value)
      AND regexp_full_match(labels['name'], '.*spark.*')
), k AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts DESC, value DESC) AS pick FROM s
)
SELECT labels['name'] AS name, labels['id'] AS id, ts, value FROM k WHERE pick = 1
