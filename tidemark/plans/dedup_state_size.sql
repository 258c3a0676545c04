-- Hourly size, growth and late drops of each query's first state store.
WITH b AS (
    SELECT query_id, query_name,
           date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
           state_operators[1] AS s
    FROM {{progress_batches}} AS p WHERE len(state_operators) >= 1
)
SELECT query_id, any_value(query_name) AS query_name, hour, count(*) AS batches,
       max(s.num_rows_total) AS max_state_rows,
       CAST(sum(s.num_rows_updated) AS BIGINT) AS updated,
       CAST(sum(s.num_rows_dropped_by_watermark) AS BIGINT) AS dropped_by_watermark
FROM b GROUP BY query_id, hour
