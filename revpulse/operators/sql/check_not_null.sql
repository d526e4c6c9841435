SELECT 'accounts' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM accounts
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS null_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'mrr_amount' AS column_name, CAST(count(*) FILTER (WHERE mrr_amount IS NULL) AS BIGINT) AS null_rows FROM subscriptions
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_id' AS column_name, CAST(count(*) FILTER (WHERE usage_id IS NULL) AS BIGINT) AS null_rows FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'subscription_id' AS column_name, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS null_rows FROM feature_usage
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, CAST(count(*) FILTER (WHERE ticket_id IS NULL) AS BIGINT) AS null_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM support_tickets
UNION ALL
SELECT 'churn_events' AS table_name, 'churn_event_id' AS column_name, CAST(count(*) FILTER (WHERE churn_event_id IS NULL) AS BIGINT) AS null_rows FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM churn_events
