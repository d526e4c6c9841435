-- uses: subscription_spine
SELECT report_month, plan_tier, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts, CAST(sum(mrr_amount) AS DECIMAL(28,2)) AS mrr
FROM subscription_spine GROUP BY report_month, plan_tier
