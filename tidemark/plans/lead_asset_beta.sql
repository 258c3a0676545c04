-- Per asset, its minute-to-minute price changes against those of the lead asset.
WITH c AS (
    SELECT id, date_trunc('minute', event_time) AS minute, ln(arg_max(current_price, event_time)) AS close
    FROM {{dedup_lake_quotes}} AS d WHERE isfinite(current_price) AND current_price > 0 GROUP BY ALL
), p AS (
    SELECT c.id, c.close - lag(c.close) OVER w AS r, l.close - lag(l.close) OVER w AS b
    FROM c JOIN c AS l ON l.minute = c.minute AND l.id = 'aurelion' WINDOW w AS (PARTITION BY c.id ORDER BY c.minute)
)
SELECT id, count(*) AS pairs, CASE WHEN min(b) < max(b) THEN covar_pop(r, b) / var_pop(b) END AS beta,
       CASE WHEN min(b) < max(b) AND min(r) < max(r) THEN corr(r, b) END AS correlation
FROM p WHERE r IS NOT NULL GROUP BY id
