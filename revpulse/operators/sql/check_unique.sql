SELECT 'accounts' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, CAST(subscription_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_id' AS column_name, CAST(usage_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM feature_usage WHERE usage_id IS NOT NULL GROUP BY usage_id HAVING count(*) > 1
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, CAST(ticket_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'churn_events' AS table_name, 'churn_event_id' AS column_name, CAST(churn_event_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM churn_events WHERE churn_event_id IS NOT NULL GROUP BY churn_event_id HAVING count(*) > 1
