-- uses: merge_subscription_state
WITH x_bounds AS (
    SELECT CAST(date_trunc('month', min(start_date)) AS DATE) AS lo,
           CAST(date_trunc('month', max(coalesce(end_date, @AS_OF))) AS DATE) AS hi
    FROM merge_subscription_state WHERE is_trial = false AND mrr_amount > 0
),
x_months AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM x_bounds WHERE lo IS NOT NULL AND hi >= lo
)
SELECT s.subscription_id, s.account_id, x.m AS report_month, s.plan_tier, s.seats, s.mrr_amount, s.start_date,
       s.end_date, s.upgrade_flag, s.downgrade_flag, s.churn_flag, s.billing_frequency
FROM merge_subscription_state s
JOIN x_months x
  ON x.m >= CAST(date_trunc('month', s.start_date) AS DATE)
 AND x.m < CAST(date_trunc('month', coalesce(s.end_date, CAST(@AS_OF + INTERVAL 1 MONTH AS DATE))) AS DATE)
WHERE s.is_trial = false AND s.mrr_amount > 0
