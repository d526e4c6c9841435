-- uses: subscription_spine
SELECT account_id, report_month, CAST(sum(mrr_amount) AS DECIMAL(28,2)) AS mrr
FROM subscription_spine WHERE account_id IS NOT NULL
GROUP BY account_id, report_month
