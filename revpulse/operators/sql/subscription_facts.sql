-- uses: stage_subscriptions
SELECT s.subscription_id, s.account_id, a.account_name, a.industry, s.start_date, s.end_date, s.plan_tier,
       s.seats, s.mrr_amount, s.arr_amount, s.is_trial, s.upgrade_flag, s.downgrade_flag, s.churn_flag,
       s.billing_frequency, s.auto_renew_flag, s.is_active,
       CAST(datediff('day', s.start_date, coalesce(s.end_date, @AS_OF)) AS INTEGER) AS subscription_duration_days,
       CASE WHEN s.is_trial THEN 'trial' WHEN s.churn_flag THEN 'churned' WHEN s.is_active THEN 'active'
            ELSE 'inactive' END AS subscription_status
FROM stage_subscriptions s
LEFT JOIN accounts a ON a.account_id = s.account_id
