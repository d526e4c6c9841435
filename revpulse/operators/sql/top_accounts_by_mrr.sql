-- uses: account_monthly_mrr
WITH x AS (
    SELECT report_month, account_id, mrr,
           row_number() OVER (PARTITION BY report_month ORDER BY mrr DESC, account_id ASC) AS rnk,
           sum(mrr) OVER (PARTITION BY report_month) AS total
    FROM account_monthly_mrr
)
SELECT report_month, CAST(rnk AS INTEGER) AS rank, account_id, mrr, CAST(sign(mrr) * ((2 * 10000 * abs(CAST((mrr) * 100 AS HUGEINT)) + CAST((total) * 100 AS HUGEINT)) // (2 * CAST((total) * 100 AS HUGEINT))) / 100.0 AS DOUBLE) AS share_pct
FROM x WHERE rnk <= 10
