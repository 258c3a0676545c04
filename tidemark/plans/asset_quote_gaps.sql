-- Per asset, gaps between quotes above five times the asset's median spacing.
WITH q AS (SELECT DISTINCT id, event_time FROM lake_ticks WHERE id IS NOT NULL AND event_time IS NOT NULL),
g AS (
    SELECT id, event_time AS gap_start, lead(event_time) OVER (PARTITION BY id ORDER BY event_time) AS gap_end
    FROM q
),
s AS (SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS gap FROM g WHERE gap_end IS NOT NULL),
m AS (SELECT id, quantile_cont(gap::DOUBLE, 0.5) AS med FROM s GROUP BY id)
SELECT s.id, gap_start, gap_end, gap / 1000000.0 AS gap_sec, med / 1000000.0 AS median_sec
FROM s JOIN m ON s.id = m.id WHERE gap > 5 * med
