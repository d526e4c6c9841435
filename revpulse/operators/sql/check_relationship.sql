SELECT 'subscriptions' AS table_name, s.subscription_id AS row_id, s.account_id
FROM subscriptions s WHERE s.account_id IS NOT NULL AND s.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'churn_events', c.churn_event_id, c.account_id
FROM churn_events c WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
