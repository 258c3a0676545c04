-- Ranking history of the hour of runs.
SELECT * FROM {{scheduled_rankings}} AS r
