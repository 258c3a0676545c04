-- Count and share of stored metadata per status.
SELECT data_status, count(*) AS "rows", count(*) / sum(count(*)) OVER () AS share
FROM {{scheduled_metadata_history}} AS m GROUP BY data_status
