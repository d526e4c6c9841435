-- uses: mrr_movements, account_monthly_mrr
SELECT m.account_id, m.report_month, p.report_month AS last_paid_month,
       CAST(datediff('month', p.report_month, m.report_month) - 1 AS INTEGER) AS gap_months,
       p.mrr AS mrr_before, m.current_mrr AS mrr_after
FROM mrr_movements m
LEFT JOIN account_monthly_mrr p ON p.account_id = m.account_id
 AND p.report_month = (SELECT max(q.report_month) FROM account_monthly_mrr q
                       WHERE q.account_id = m.account_id AND q.report_month < m.report_month)
WHERE m.movement_type = 'reactivation'
