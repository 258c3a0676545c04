-- Records per outcome when the whole topic is one micro-batch, so that none is late.
WITH failed AS (SELECT * FROM {{unparsed_tick_records}} AS u),
passed AS (
    SELECT event_id FROM {{parse_tick_records}} AS p
    WHERE NOT EXISTS (SELECT 1 FROM failed AS f WHERE f."partition" = p."partition" AND f."offset" = p."offset")
),
counts AS (
    SELECT 'landed' AS outcome, count(DISTINCT event_id) AS records FROM passed
    UNION ALL SELECT 'repeated', count(*) - count(DISTINCT event_id) FROM passed
    UNION ALL SELECT reason, count(*) FROM failed GROUP BY reason
)
SELECT outcome, records FROM counts WHERE records > 0
