SELECT c.churn_event_id, c.account_id, a.industry, a.country, a.signup_date, c.churn_date, c.reason_code,
       c.refund_amount_usd, c.preceding_upgrade_flag, c.preceding_downgrade_flag, c.is_reactivation,
       c.feedback_text, CAST(date_trunc('month', c.churn_date) AS DATE) AS churn_month,
       CAST(datediff('day', a.signup_date, c.churn_date) AS INTEGER) AS days_to_churn
FROM churn_events c
LEFT JOIN accounts a ON a.account_id = c.account_id
