-- Every kept tick with whether it is its asset's newest.
SELECT id, event_time, event_time = max(event_time) OVER (PARTITION BY id) AS is_latest
FROM {{run_ticks}} AS r
