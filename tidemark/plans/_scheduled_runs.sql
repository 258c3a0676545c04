-- The 31 runs, 03:00 to 04:00 UTC every two minutes.
SELECT CAST(r AS INTEGER) AS r,
       TIMESTAMPTZ '2026-03-02 03:00:00+00' + to_minutes(CAST(2 * r AS BIGINT)) AS as_of
FROM range(31) AS g(r)
