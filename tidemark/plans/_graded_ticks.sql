-- Deduplicated, graded ticks of the run at 2026-03-02 04:00 UTC, too-late included.
WITH seen AS (
    SELECT * FROM lake_ticks
    WHERE kafka_timestamp <= TIMESTAMPTZ '2026-03-02 04:00:00+00'
      AND event_time >= TIMESTAMPTZ '2026-03-02 03:40:00+00'
      AND id IS NOT NULL
), picked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, event_time
        ORDER BY producer_time ASC NULLS LAST, event_id ASC NULLS LAST, "partition", "offset"
    ) AS pick
    FROM seen
), graded AS (
    SELECT event_id, event_time, producer_time, producer_id, id, symbol,
           current_price AS price,
           TIMESTAMPTZ '2026-03-02 04:00:00+00' AS processing_time,
           CAST(1772424000 AS BIGINT) AS run_id,
           1772424000 - CAST(floor(epoch(event_time)) AS BIGINT) AS lateness_sec,
           1772424000 - CAST(floor(epoch(producer_time)) AS BIGINT) AS ingestion_delay_sec
    FROM picked WHERE pick = 1
)
SELECT *,
       CASE WHEN lateness_sec <= 420 THEN 'fresh'
            WHEN lateness_sec <= 1020 THEN 'late'
            ELSE 'too_late' END AS data_status
FROM graded
