-- uses: health_scorecard, churn_months
SELECT h.account_id, h.report_month, h.health_score, cm.account_id IS NOT NULL AS churned_next_month
FROM health_scorecard h
LEFT JOIN churn_months cm
  ON cm.account_id = h.account_id AND cm.report_month = CAST(h.report_month + INTERVAL 1 MONTH AS DATE)
WHERE h.health_tier = 'critical'
