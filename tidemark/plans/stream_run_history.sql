-- One line per run of each stream query.
WITH r AS (
    SELECT query_id, run_id, any_value(query_name) AS query_name,
           count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch_id,
           max(batch_id) AS last_batch_id, min("timestamp") AS started,
           max("timestamp") AS last_trigger, CAST(sum(num_input_rows) AS BIGINT) AS input_rows
    FROM {{progress_batches}} AS b GROUP BY query_id, run_id
)
SELECT query_name, query_id, run_id, batches, first_batch_id, last_batch_id, started,
       last_trigger, input_rows, min(started) OVER (PARTITION BY query_id) < started AS restarted
FROM r
