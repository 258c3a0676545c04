-- Polls and delivered quotes per UTC hour and status code.
WITH arrays AS (
    SELECT poll_id, body FROM market_responses WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), objects AS (
    SELECT poll_id, count(*) AS quotes
    FROM arrays, range(CAST(json_array_length(body) AS BIGINT)) AS g(i)
    WHERE json_type(body, '$[' || i || ']') = 'OBJECT'
    GROUP BY poll_id
)
SELECT date_trunc('hour', r.fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, r.status_code,
       count(*) AS polls, CAST(coalesce(sum(o.quotes), 0) AS BIGINT) AS quotes
FROM market_responses AS r LEFT JOIN objects AS o ON r.poll_id = o.poll_id
GROUP BY 1, 2
