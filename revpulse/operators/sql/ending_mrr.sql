-- uses: subscription_spine
SELECT report_month, CAST(sum(mrr_amount) AS DECIMAL(28,2)) AS ending_mrr,
       CAST(count(DISTINCT account_id) AS BIGINT) AS active_accounts
FROM subscription_spine GROUP BY report_month
