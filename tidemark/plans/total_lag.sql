-- Sum of each batch's partition lags.
SELECT any_value(query_name) AS query_name, query_id, run_id, batch_id,
       any_value("timestamp") AS "timestamp", CAST(sum(lag) AS BIGINT) AS total_lag
FROM {{partition_lag}} AS l
GROUP BY query_id, run_id, batch_id
