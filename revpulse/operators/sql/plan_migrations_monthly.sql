-- uses: snapshot_subscription_history
WITH x_versions AS (
    SELECT *, CASE WHEN is_trial = false AND mrr_amount > 0 THEN mrr_amount ELSE 0 END AS revenue FROM snapshot_subscription_history
)
SELECT CAST(date_trunc('month', b.valid_from) AS DATE) AS change_month, a.plan_tier AS from_plan_tier,
       b.plan_tier AS to_plan_tier, count(*) AS changes, count(DISTINCT b.subscription_id) AS subscriptions,
       CAST(sum(greatest(b.revenue - a.revenue, 0)) AS DECIMAL(28,2)) AS mrr_gained,
       CAST(sum(least(b.revenue - a.revenue, 0)) AS DECIMAL(28,2)) AS mrr_lost
FROM x_versions a JOIN x_versions b ON a.subscription_id = b.subscription_id AND a.valid_to = b.valid_from
WHERE a.plan_tier IS DISTINCT FROM b.plan_tier OR a.revenue <> b.revenue
GROUP BY ALL
