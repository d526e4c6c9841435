-- uses: mrr_summary
WITH x AS (
    SELECT report_month, CAST(new_mrr + expansion_mrr + reactivation_mrr AS DECIMAL(28,2)) AS gained_mrr,
           CAST(abs(contraction_mrr + churn_mrr) AS DECIMAL(28,2)) AS lost_mrr
    FROM mrr_summary
)
SELECT report_month, gained_mrr, lost_mrr,
       CASE WHEN lost_mrr <> 0 THEN CAST(sign(gained_mrr) * ((2 * 100 * abs(CAST(gained_mrr * 100 AS HUGEINT))
            + CAST(lost_mrr * 100 AS HUGEINT)) // (2 * CAST(lost_mrr * 100 AS HUGEINT))) / 100.0 AS DOUBLE) END
       AS quick_ratio
FROM x
