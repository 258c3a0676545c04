-- Silences of over twice a stage's cadence, up to 06:00 UTC of 2 March 2026.
WITH signals AS (
    SELECT 'poll' AS stage, NULL::VARCHAR AS query_id, fetched_at AS moment, 30 AS cadence
    FROM market_responses WHERE status_code = 200
    UNION
    SELECT 'stream', query_id, "timestamp", 30 FROM {{stream_batch_metrics}} AS b WHERE num_input_rows > 0
    UNION
    SELECT 'run', NULL, ingestion_time, 120 FROM event_history
),
spans AS (
    SELECT *, lead(moment) OVER (PARTITION BY stage, query_id ORDER BY moment) AS silent_to
    FROM signals WHERE epoch_us(moment) <= epoch_us(TIMESTAMP '2026-03-02 06:00:00')
),
timed AS (
    SELECT *, coalesce(epoch_us(silent_to), epoch_us(TIMESTAMP '2026-03-02 06:00:00')) - epoch_us(moment) AS silent
    FROM spans
)
SELECT stage, query_id, moment AS silent_from, silent_to, silent / 1000000.0 AS silent_sec
FROM timed WHERE silent > 2000000 * cadence
