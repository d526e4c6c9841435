-- uses: mrr_summary
WITH x AS (SELECT report_month, CAST(-churn_mrr AS DOUBLE) AS churn_amount FROM mrr_summary),
s AS (SELECT avg(churn_amount) AS mean_churn, stddev_samp(churn_amount) AS stddev_churn FROM x)
SELECT x.report_month, x.churn_amount, s.mean_churn, s.stddev_churn,
       coalesce(x.churn_amount > s.mean_churn + 2 * s.stddev_churn, false) AS is_spike
FROM x, s
