WITH x_bounds AS (
    SELECT CAST(date_trunc('month', min(start_date)) AS DATE) AS lo,
           CAST(date_trunc('month', max(coalesce(end_date, @AS_OF))) AS DATE) AS hi
    FROM subscriptions WHERE is_trial = false AND mrr_amount > 0
)
SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)
       AS month_start
FROM x_bounds WHERE lo IS NOT NULL AND hi >= lo
