-- uses: account_monthly_mrr
WITH x_c AS (SELECT account_id, min(report_month) AS cohort_month FROM account_monthly_mrr GROUP BY account_id),
x_last AS (SELECT max(report_month) AS last_month FROM account_monthly_mrr),
x_size AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_accounts FROM x_c GROUP BY cohort_month),
x_grid AS (
    SELECT s.cohort_month, s.cohort_accounts,
           CAST(unnest(generate_series(CAST(s.cohort_month AS TIMESTAMP), CAST(l.last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM x_size s, x_last l
),
x_v AS (
    SELECT c.cohort_month, a.report_month AS m, count(*) AS retained, sum(a.mrr) AS mrr
    FROM account_monthly_mrr a JOIN x_c c ON c.account_id = a.account_id
    GROUP BY c.cohort_month, a.report_month
),
x_r AS (
    SELECT g.cohort_month, g.m, g.cohort_accounts, CAST(coalesce(v.retained, 0) AS BIGINT) AS retained_accounts,
           CAST(coalesce(v.mrr, 0) AS DECIMAL(28,2)) AS cohort_mrr
    FROM x_grid g LEFT JOIN x_v v ON v.cohort_month = g.cohort_month AND v.m = g.m
),
x_s AS (
    SELECT r.*, (SELECT r2.cohort_mrr FROM x_r r2 WHERE r2.cohort_month = r.cohort_month AND r2.m = r.cohort_month) AS start_mrr
    FROM x_r r
)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_accounts,
       retained_accounts, cohort_mrr, CAST(start_mrr AS DECIMAL(28,2)) AS start_mrr,
       CASE WHEN start_mrr <> 0 THEN CAST(sign(cohort_mrr) * ((2 * 10000 * abs(CAST((cohort_mrr) * 100 AS HUGEINT)) + CAST((start_mrr) * 100 AS HUGEINT)) // (2 * CAST((start_mrr) * 100 AS HUGEINT))) / 100.0 AS DOUBLE) END AS revenue_retention_pct
FROM x_s
