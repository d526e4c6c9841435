-- uses: churn_months, mrr_movements
WITH x_events AS (SELECT account_id, report_month FROM churn_months WHERE report_month <= @AS_OF),
x_losses AS (SELECT * FROM mrr_movements WHERE mrr_change < 0 AND report_month <= @AS_OF),
x_found AS (
    SELECT account_id, report_month, 'event_without_loss' AS issue, 0 AS lost_mrr
    FROM x_events ANTI JOIN x_losses USING (account_id, report_month)
    UNION ALL
    SELECT account_id, report_month, 'loss_without_event', previous_mrr
    FROM x_losses ANTI JOIN x_events USING (account_id, report_month) WHERE current_mrr = 0
),
x_counterparts AS (
    SELECT account_id, 'event_without_loss' AS issue, report_month AS m FROM x_losses
    UNION ALL
    SELECT account_id, 'loss_without_event', report_month FROM x_events
),
x_nearest AS (
    SELECT account_id, report_month, issue, lost_mrr,
           arg_min(m, 2 * abs(datediff('month', report_month, m)) + CAST(m > report_month AS INTEGER)) AS nearest_month
    FROM x_found LEFT JOIN x_counterparts USING (account_id, issue)
    GROUP BY account_id, report_month, issue, lost_mrr
)
SELECT account_id, report_month, issue, CAST(lost_mrr AS DECIMAL(28,2)) AS lost_mrr, nearest_month,
       CAST(datediff('month', report_month, nearest_month) AS INTEGER) AS months_apart
FROM x_nearest
