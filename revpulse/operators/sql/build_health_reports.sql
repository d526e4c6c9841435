-- uses: health_summary
SELECT report_month, total_accounts, healthy_accounts, at_risk_accounts, critical_accounts, avg_health_score,
       median_health_score
FROM health_summary
