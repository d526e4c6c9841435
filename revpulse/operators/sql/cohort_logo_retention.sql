-- uses: account_monthly_mrr, subscription_spine
WITH x_cohorts AS (SELECT account_id, min(report_month) AS cohort_month FROM account_monthly_mrr GROUP BY account_id),
x_members AS (
    SELECT c.account_id, c.cohort_month, max(s.plan_tier) AS plan_tier
    FROM x_cohorts c JOIN subscription_spine s ON s.account_id = c.account_id AND s.report_month = c.cohort_month
    GROUP BY c.account_id, c.cohort_month
),
x_groups AS (SELECT cohort_month, plan_tier, count(*) AS cohort_accounts FROM x_members GROUP BY ALL),
x_months AS (
    SELECT CAST(unnest(generate_series(CAST(min(report_month) AS TIMESTAMP), CAST(max(report_month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM account_monthly_mrr
),
x_paying AS (
    SELECT p.cohort_month, p.plan_tier, a.report_month AS m, count(*) AS accounts
    FROM x_members p JOIN account_monthly_mrr a USING (account_id) GROUP BY ALL
)
SELECT g.cohort_month, g.plan_tier, CAST(datediff('month', g.cohort_month, x.m) AS INTEGER) AS months_since, g.cohort_accounts,
       coalesce(p.accounts, 0) AS retained_accounts,
       ((20000 * coalesce(p.accounts, 0) + g.cohort_accounts) // (2 * g.cohort_accounts)) / 100.0 AS retention_pct
FROM x_groups g
JOIN x_months x ON x.m >= g.cohort_month
LEFT JOIN x_paying p ON p.cohort_month = g.cohort_month AND p.plan_tier IS NOT DISTINCT FROM g.plan_tier AND p.m = x.m
