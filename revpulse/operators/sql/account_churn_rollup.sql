SELECT account_id,
       CAST(count(*) AS BIGINT) AS churn_event_count,
       max(churn_date) AS last_churn_date,
       bool_or(is_reactivation) AS has_reactivation,
       string_agg(DISTINCT reason_code, ', ' ORDER BY reason_code) AS churn_reasons,
       CAST(sum(refund_amount_usd) AS DECIMAL(28,2)) AS total_refund_amount
FROM churn_events
GROUP BY account_id
