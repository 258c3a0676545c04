-- Presence, nulls and wrong types per top-level key of topic messages.
WITH o AS (
    SELECT try(decode(value)) AS text FROM tick_records
), objects AS (
    SELECT text FROM o WHERE json_valid(text) AND json_type(text) = 'OBJECT'
), k AS (
    SELECT text, unnest(json_keys(text)) AS field FROM objects
), t AS (
    SELECT field, json_type(text, '$."' || field || '"') AS jt FROM k
)
SELECT field,
       field IN ('event_id', 'event_time', 'producer_time', 'producer_id', 'id', 'symbol',
                 'current_price', 'market_cap', 'total_volume', 'high_24h', 'low_24h',
                 'last_updated') AS known,
       count(*) AS present,
       count(*) FILTER (WHERE jt = 'NULL') AS nulls,
       count(*) FILTER (WHERE jt <> 'NULL' AND NOT (
           (field IN ('event_id', 'event_time', 'producer_time', 'producer_id', 'id', 'symbol',
                      'last_updated') AND jt = 'VARCHAR')
           OR (field IN ('current_price', 'market_cap', 'total_volume', 'high_24h', 'low_24h')
               AND jt IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')))) AS mistyped,
       (SELECT count(*) FROM objects) AS records
FROM t GROUP BY field
