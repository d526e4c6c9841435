-- uses: account_subscription_rollup, account_churn_rollup
SELECT a.account_id, a.account_name, a.industry, a.country, a.signup_date, a.referral_source,
       a.plan_tier AS initial_plan_tier, a.seats AS initial_seats, a.is_trial, a.churn_flag,
       s.total_subscriptions, s.active_subscriptions, s.total_mrr AS current_total_mrr,
       s.first_subscription_date, s.latest_subscription_date, s.current_plan_tier,
       s.total_upgrades, s.total_downgrades,
       c.churn_event_count, c.last_churn_date, c.has_reactivation, c.churn_reasons, c.total_refund_amount,
       CAST(datediff('day', a.signup_date, coalesce(c.last_churn_date, @AS_OF)) AS INTEGER) AS account_lifetime_days
FROM accounts a
LEFT JOIN account_subscription_rollup s ON s.account_id = a.account_id
LEFT JOIN account_churn_rollup c ON c.account_id = a.account_id
