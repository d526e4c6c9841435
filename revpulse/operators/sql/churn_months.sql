-- uses: churn_facts
SELECT DISTINCT account_id, churn_month AS report_month
FROM churn_facts
WHERE coalesce(is_reactivation, false) = false AND account_id IS NOT NULL AND churn_month IS NOT NULL
