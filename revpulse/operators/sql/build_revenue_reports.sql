-- uses: mrr_summary
SELECT report_month, active_accounts, beginning_mrr, net_mrr_change, ending_mrr FROM mrr_summary
