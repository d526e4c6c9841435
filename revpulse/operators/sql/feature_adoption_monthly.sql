-- uses: usage_facts
WITH x AS (
    SELECT *, CAST(date_trunc('month', usage_date) AS DATE) AS report_month, lower(trim(feature_name)) AS feature
    FROM usage_facts WHERE account_id IS NOT NULL
),
a AS (SELECT report_month, count(DISTINCT account_id) AS active FROM x GROUP BY 1),
f AS (
    SELECT report_month, feature, count(DISTINCT account_id) AS accounts, count(DISTINCT usage_id) AS events,
           coalesce(sum(usage_count), 0) AS total_usage_count
    FROM x GROUP BY 1, 2
)
SELECT f.report_month, f.feature, CAST(f.accounts AS BIGINT) AS accounts, CAST(f.events AS BIGINT) AS events,
       CAST(f.total_usage_count AS BIGINT) AS total_usage_count,
       CAST((2 * 100 * (100 * f.accounts) + (a.active)) // (2 * (a.active)) / 100.0 AS DOUBLE) AS share_of_active_accounts
FROM f JOIN a ON a.report_month = f.report_month
