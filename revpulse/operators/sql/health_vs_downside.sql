-- uses: health_summary, mrr_waterfall
SELECT s.report_month, s.total_accounts, s.healthy_accounts, s.at_risk_accounts, s.critical_accounts, s.avg_health_score,
       w.churn_mrr, w.contraction_mrr, CAST(w.churn_mrr + w.contraction_mrr AS DECIMAL(28,2)) AS total_downside_mrr
FROM health_summary s
LEFT JOIN (
    SELECT report_month,
           CAST(sum(CASE WHEN movement_type = 'churn' THEN mrr_change ELSE 0 END) AS DECIMAL(28,2)) AS churn_mrr,
           CAST(sum(CASE WHEN movement_type = 'contraction' THEN mrr_change ELSE 0 END) AS DECIMAL(28,2)) AS contraction_mrr
    FROM mrr_waterfall GROUP BY report_month
) w ON s.report_month = w.report_month
