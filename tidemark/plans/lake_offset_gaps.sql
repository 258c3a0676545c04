-- Runs of offsets missing between a partition's smallest and largest stored offset.
WITH o AS (SELECT DISTINCT "partition", "offset" FROM lake_ticks),
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM o)
SELECT "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
