-- uses: subscription_spine
SELECT s.report_month,
       grouping(a.industry) = 1 AS all_industries, grouping(a.country) = 1 AS all_countries, grouping(s.plan_tier) = 1 AS all_plans,
       a.industry, a.country, s.plan_tier,
       count(*)::BIGINT AS subscriptions, count(DISTINCT s.account_id)::BIGINT AS accounts, sum(s.mrr_amount) AS mrr
FROM subscription_spine s LEFT JOIN accounts a ON a.account_id = s.account_id
GROUP BY s.report_month, CUBE (a.industry, a.country, s.plan_tier)
