-- uses: prior_month_health_movements, mrr_movements
WITH x_followed AS (
    SELECT p.*, (SELECT min(m.report_month) FROM mrr_movements m
                 WHERE m.account_id = p.account_id AND m.report_month > p.report_month AND m.movement_type = 'churn') AS next_churn_month
    FROM prior_month_health_movements p WHERE p.movement_type = 'expansion' AND p.prior_health_tier = 'critical'
)
SELECT account_id, report_month, mrr_change, prior_health_score, next_churn_month,
       CAST(datediff('month', report_month, next_churn_month) AS INTEGER) AS months_to_churn
FROM x_followed
