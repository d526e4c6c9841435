-- uses: churn_facts, health_scorecard
SELECT e.churn_event_id, e.account_id, e.churn_month AS report_month, e.reason_code, h.health_score, h.health_tier,
       h.total_error_count, h.avg_satisfaction_score, h.escalation_count, h.total_usage_count
FROM churn_facts e
LEFT JOIN health_scorecard h ON e.account_id = h.account_id AND e.churn_month = h.report_month
WHERE coalesce(e.is_reactivation, false) = false
