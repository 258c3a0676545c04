-- Quotes of successful API responses that have an id and a readable quote time.
SELECT * FROM (
    SELECT *, CASE WHEN regexp_matches(last_updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
                   THEN TRY_CAST(last_updated AS TIMESTAMPTZ) END AS event_time
    FROM {{market_snapshot_explode}} AS s)
WHERE id IS NOT NULL AND event_time IS NOT NULL
