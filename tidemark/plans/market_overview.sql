-- Per minute with a usable row, every asset's newest row before the minute's end, summed up.
WITH u AS (
    SELECT lower(trim(id, E' \t\r\n')) AS asset, event_time, market_cap AS cap,
           CASE WHEN isfinite(total_volume) THEN total_volume END AS volume
    FROM lake_ticks WHERE id IS NOT NULL AND event_time IS NOT NULL AND isfinite(market_cap) AND market_cap > 0
), n AS (
    SELECT date_trunc('minute', event_time) AS minute, asset, cap, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY asset, date_trunc('minute', event_time)
                                     ORDER BY event_time DESC, cap DESC, volume DESC NULLS LAST) AS pick FROM u)
    WHERE pick = 1
), v AS (
    SELECT *, lead(minute) OVER (PARTITION BY asset ORDER BY minute) AS until FROM n
)
SELECT m.minute, count(*) AS assets, sum(cap) AS market_cap, sum(coalesce(volume, 0)) AS total_volume,
       first(asset ORDER BY cap DESC, asset) AS top_id, max(cap) / sum(cap) AS dominance
FROM (SELECT DISTINCT minute FROM n) AS m JOIN v ON v.minute <= m.minute AND (m.minute < v.until OR v.until IS NULL)
GROUP BY m.minute
