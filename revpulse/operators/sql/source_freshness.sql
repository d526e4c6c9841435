SELECT 'accounts' AS table_name, 'signup_date' AS freshness_column, CAST(max(signup_date) AS TIMESTAMP) AS latest_value, CAST(datediff('day', CAST(max(signup_date) AS DATE), @AS_OF) AS INTEGER) AS age_days FROM accounts
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS freshness_column, CAST(max(start_date) AS TIMESTAMP) AS latest_value, CAST(datediff('day', CAST(max(start_date) AS DATE), @AS_OF) AS INTEGER) AS age_days FROM subscriptions
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_date' AS freshness_column, CAST(max(usage_date) AS TIMESTAMP) AS latest_value, CAST(datediff('day', CAST(max(usage_date) AS DATE), @AS_OF) AS INTEGER) AS age_days FROM feature_usage
UNION ALL
SELECT 'support_tickets' AS table_name, 'submitted_at' AS freshness_column, CAST(max(submitted_at) AS TIMESTAMP) AS latest_value, CAST(datediff('day', CAST(max(submitted_at) AS DATE), @AS_OF) AS INTEGER) AS age_days FROM support_tickets
UNION ALL
SELECT 'churn_events' AS table_name, 'churn_date' AS freshness_column, CAST(max(churn_date) AS TIMESTAMP) AS latest_value, CAST(datediff('day', CAST(max(churn_date) AS DATE), @AS_OF) AS INTEGER) AS age_days FROM churn_events
UNION ALL
SELECT 'subscription_updates' AS table_name, 'updated_at' AS freshness_column, CAST(max(updated_at) AS TIMESTAMP) AS latest_value, CAST(datediff('day', CAST(max(updated_at) AS DATE), @AS_OF) AS INTEGER) AS age_days FROM subscription_updates
