-- uses: account_monthly_mrr, churn_months
-- Every month's revenue counts once as its own month's and once as the next month's past.
WITH ledger AS (
    SELECT account_id, report_month, mrr AS now, 0 AS past FROM account_monthly_mrr
    UNION ALL
    SELECT account_id, CAST(report_month + INTERVAL 1 MONTH AS DATE), 0, mrr FROM account_monthly_mrr
),
moved AS (
    SELECT account_id, report_month, CAST(sum(now) AS DECIMAL(28,2)) AS current_mrr,
           CAST(sum(past) AS DECIMAL(28,2)) AS previous_mrr,
           (account_id, report_month) IN (SELECT (account_id, report_month) FROM churn_months) AS has_churn_event
    FROM ledger
    WHERE report_month IN (SELECT report_month FROM account_monthly_mrr)
    GROUP BY account_id, report_month
    HAVING sum(now) <> sum(past)
)
SELECT report_month, account_id, current_mrr, previous_mrr,
       CAST(current_mrr - previous_mrr AS DECIMAL(28,2)) AS mrr_change, has_churn_event, first_active_month,
       if(current_mrr > previous_mrr,
          if(previous_mrr > 0, 'expansion', if(report_month = first_active_month, 'new', 'reactivation')),
          if(has_churn_event, 'churn', 'contraction')) AS movement_type
FROM moved
JOIN (SELECT account_id, min(report_month) AS first_active_month FROM account_monthly_mrr GROUP BY ALL) USING (account_id)
