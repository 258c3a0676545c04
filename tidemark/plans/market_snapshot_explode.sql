-- One row per JSON-object element of successful responses whose body is a JSON array.
WITH a AS (
    SELECT poll_id, fetched_at, body FROM market_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), e AS (
    SELECT poll_id, fetched_at, CAST(i - 1 AS INTEGER) AS position, json_extract(body, '$[' || (i - 1) || ']') AS item
    FROM a, range(1, CAST(json_array_length(body) AS BIGINT) + 1) AS g(i)
)
SELECT poll_id, fetched_at, position,
       CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN json_extract_string(item, '$.id') END AS id,
       CASE WHEN json_type(item, '$.symbol') = 'VARCHAR' THEN json_extract_string(item, '$.symbol') END AS symbol,
       CASE WHEN json_type(item, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(item, '$.current_price') AS DOUBLE) END AS current_price,
       CASE WHEN json_type(item, '$.market_cap') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(item, '$.market_cap') AS DOUBLE) END AS market_cap,
       CASE WHEN json_type(item, '$.total_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(item, '$.total_volume') AS DOUBLE) END AS total_volume,
       CASE WHEN json_type(item, '$.high_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(item, '$.high_24h') AS DOUBLE) END AS high_24h,
       CASE WHEN json_type(item, '$.low_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(item, '$.low_24h') AS DOUBLE) END AS low_24h,
       CASE WHEN json_type(item, '$.last_updated') = 'VARCHAR' THEN json_extract_string(item, '$.last_updated') END AS last_updated
FROM e WHERE json_type(item) = 'OBJECT'
