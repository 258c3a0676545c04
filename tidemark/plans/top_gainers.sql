-- Five largest five-tick changes among the run's newest ticks.
SELECT TIMESTAMPTZ '2026-03-02 04:00:00+00' AS processing_time,
       CAST(row_number() OVER (ORDER BY change_5min DESC, id ASC) AS INTEGER) AS "rank",
       id, symbol, change_5min
FROM {{latest_snapshot}} AS l
WHERE change_5min IS NOT NULL
ORDER BY change_5min DESC, id ASC
LIMIT 5
