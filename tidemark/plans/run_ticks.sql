-- Ticks kept by the analytics run at 2026-03-02 04:00 UTC (lookback 20 min).
SELECT * FROM {{graded_ticks}} AS g WHERE data_status <> 'too_late'
