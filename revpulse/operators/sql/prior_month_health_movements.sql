-- uses: mrr_movements, health_scorecard
SELECT m.report_month, m.account_id, m.movement_type, m.mrr_change, h.health_score AS prior_health_score,
       h.health_tier AS prior_health_tier
FROM mrr_movements m
LEFT JOIN health_scorecard h
  ON h.account_id = m.account_id AND h.report_month = CAST(m.report_month - INTERVAL 1 MONTH AS DATE)
