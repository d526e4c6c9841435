-- uses: stage_subscriptions
SELECT account_id,
       CAST(count(*) AS BIGINT) AS total_subscriptions,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_subscriptions,
       CAST(sum(mrr_amount) AS DECIMAL(28,2)) AS total_mrr,
       min(start_date) AS first_subscription_date,
       max(start_date) AS latest_subscription_date,
       max(CASE WHEN is_active THEN plan_tier END) AS current_plan_tier,
       CAST(count(*) FILTER (WHERE upgrade_flag) AS BIGINT) AS total_upgrades,
       CAST(count(*) FILTER (WHERE downgrade_flag) AS BIGINT) AS total_downgrades
FROM stage_subscriptions
GROUP BY account_id
