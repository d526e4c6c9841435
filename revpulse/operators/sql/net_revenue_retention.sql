-- uses: mrr_summary
SELECT report_month, beginning_mrr,
       CAST(sign(beginning_mrr + expansion_mrr + contraction_mrr + churn_mrr) * ((2 * 10000 * abs(CAST((beginning_mrr + expansion_mrr + contraction_mrr + churn_mrr) * 100 AS HUGEINT)) + CAST((beginning_mrr) * 100 AS HUGEINT)) // (2 * CAST((beginning_mrr) * 100 AS HUGEINT))) / 100.0 AS DOUBLE) AS net_retention_pct,
       CAST(sign(beginning_mrr + contraction_mrr + churn_mrr) * ((2 * 10000 * abs(CAST((beginning_mrr + contraction_mrr + churn_mrr) * 100 AS HUGEINT)) + CAST((beginning_mrr) * 100 AS HUGEINT)) // (2 * CAST((beginning_mrr) * 100 AS HUGEINT))) / 100.0 AS DOUBLE) AS gross_retention_pct
FROM mrr_summary WHERE beginning_mrr > 0
