SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_key_rows FROM accounts
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS null_key_rows FROM subscriptions
UNION ALL
SELECT 'feature_usage' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE usage_id IS NULL) AS BIGINT) AS null_key_rows FROM feature_usage
UNION ALL
SELECT 'support_tickets' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE ticket_id IS NULL) AS BIGINT) AS null_key_rows FROM support_tickets
UNION ALL
SELECT 'churn_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE churn_event_id IS NULL) AS BIGINT) AS null_key_rows FROM churn_events
UNION ALL
SELECT 'subscription_updates' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS null_key_rows FROM subscription_updates
