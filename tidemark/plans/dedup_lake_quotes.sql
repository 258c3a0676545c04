-- One lake row per asset and quote time.
SELECT event_id, event_time, producer_time, producer_id, id, symbol, current_price, market_cap,
       total_volume, high_24h, low_24h, last_updated, kafka_timestamp, "partition", "offset", event_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id, event_time
        ORDER BY producer_time ASC NULLS LAST, event_id ASC NULLS LAST, "partition", "offset"
    ) AS pick
    FROM lake_ticks WHERE id IS NOT NULL AND event_time IS NOT NULL
) AS q WHERE pick = 1
