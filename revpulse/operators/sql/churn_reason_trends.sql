-- uses: churn_facts
SELECT churn_month, lower(trim(reason_code)) AS reason, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(coalesce(sum(refund_amount_usd), 0) AS DECIMAL(28,2)) AS refunds,
       CAST(count(*) FILTER (WHERE is_reactivation) AS BIGINT) AS reactivations,
       CAST(count(*) FILTER (WHERE feedback_text IS NOT NULL AND length(trim(feedback_text)) > 0) AS BIGINT) AS with_feedback
FROM churn_facts WHERE churn_month IS NOT NULL GROUP BY 1, 2
