-- uses: account_monthly_mrr
SELECT account_id,
       CAST(coalesce(sum(mrr) FILTER (WHERE report_month <= CAST(date_trunc('month', @AS_OF) AS DATE)), 0) AS DECIMAL(38,2)) AS revenue_to_date,
       CAST(count(*) FILTER (WHERE report_month <= CAST(date_trunc('month', @AS_OF) AS DATE)) AS BIGINT) AS paying_months,
       min(report_month) AS first_paid_month, max(report_month) AS last_paid_month
FROM account_monthly_mrr GROUP BY account_id
