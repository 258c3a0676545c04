-- Rates and trigger duration per micro-batch, 0 for what is absent.
SELECT query_name, query_id, run_id, batch_id, "timestamp", num_input_rows,
       coalesce(input_rows_per_second, 0.0) AS input_rows_per_second,
       coalesce(processed_rows_per_second, 0.0) AS processed_rows_per_second,
       CAST(coalesce(map_extract_value(duration_ms, 'triggerExecution'), 0) AS BIGINT) AS trigger_ms
FROM {{progress_batches}} AS b
