-- One progress record per micro-batch: the latest poll of it.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id, run_id, batch_id ORDER BY polled_at DESC) AS pick
    FROM stream_progress
) AS polls WHERE pick = 1
