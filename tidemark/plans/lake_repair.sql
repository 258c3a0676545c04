-- One row per record of the lake, lost quote times read from last_updated, dates derived anew.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS pick,
           coalesce(event_time, CASE WHEN regexp_matches(last_updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
                                     THEN TRY_CAST(last_updated AS TIMESTAMPTZ) END) AS quoted
    FROM lake_ticks
)
SELECT event_id, quoted AS event_time, producer_time, producer_id, id, symbol, current_price, market_cap, total_volume,
       high_24h, low_24h, last_updated, kafka_timestamp, "partition", "offset", CAST(quoted AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM r WHERE pick = 1
