-- uses: mrr_summary
SELECT report_month, beginning_mrr, net_mrr_change, ending_mrr,
       CAST(abs(ending_mrr - (beginning_mrr + net_mrr_change)) AS DECIMAL(28,2)) AS discrepancy
FROM mrr_summary
WHERE beginning_mrr IS NOT NULL AND abs(ending_mrr - (beginning_mrr + net_mrr_change)) > 1
