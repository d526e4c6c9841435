WITH x AS (
    SELECT account_id, min(start_date) FILTER (WHERE is_trial) AS trial_start,
           max(start_date) FILTER (WHERE is_trial = false AND mrr_amount > 0) AS paid_start
    FROM subscriptions WHERE account_id IS NOT NULL AND start_date IS NOT NULL GROUP BY account_id
)
SELECT CAST(date_trunc('month', trial_start) AS DATE) AS trial_month, CAST(count(*) AS BIGINT) AS trial_accounts,
       CAST(count(*) FILTER (WHERE paid_start >= trial_start) AS BIGINT) AS converted_accounts,
       CAST((2 * 10000 * count(*) FILTER (WHERE paid_start >= trial_start) + count(*)) // (2 * count(*)) / 100.0 AS DOUBLE)
       AS conversion_pct
FROM x WHERE trial_start IS NOT NULL GROUP BY 1
