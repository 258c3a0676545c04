-- Count and share per status of the run's deduplicated ticks.
SELECT data_status, count(*) AS "rows", count(*) / sum(count(*)) OVER () AS share
FROM {{graded_ticks}} AS g GROUP BY data_status
