SELECT 'accounts' AS table_name, 'not_null:account_id' AS check_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failing_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'accepted:industry' AS check_name, CAST(count(*) FILTER (WHERE industry IS NOT NULL AND industry NOT IN ('DevTools','EdTech','FinTech','HealthTech','Cybersecurity')) AS BIGINT) AS failing_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'accepted:plan_tier' AS check_name, CAST(count(*) FILTER (WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('Basic','Pro','Enterprise')) AS BIGINT) AS failing_rows FROM accounts
UNION ALL
SELECT 'subscriptions' AS table_name, 'not_null:subscription_id' AS check_name, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS failing_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'not_null:account_id' AS check_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failing_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'not_null:mrr_amount' AS check_name, CAST(count(*) FILTER (WHERE mrr_amount IS NULL) AS BIGINT) AS failing_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'accepted:plan_tier' AS check_name, CAST(count(*) FILTER (WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('Basic','Pro','Enterprise')) AS BIGINT) AS failing_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'accepted:billing_frequency' AS check_name, CAST(count(*) FILTER (WHERE billing_frequency IS NOT NULL AND billing_frequency NOT IN ('monthly','annual')) AS BIGINT) AS failing_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'relationship:account_id' AS check_name, CAST(count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS BIGINT) AS failing_rows FROM subscriptions
UNION ALL
SELECT 'feature_usage' AS table_name, 'not_null:usage_id' AS check_name, CAST(count(*) FILTER (WHERE usage_id IS NULL) AS BIGINT) AS failing_rows FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'not_null:subscription_id' AS check_name, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS failing_rows FROM feature_usage
UNION ALL
SELECT 'support_tickets' AS table_name, 'not_null:ticket_id' AS check_name, CAST(count(*) FILTER (WHERE ticket_id IS NULL) AS BIGINT) AS failing_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'not_null:account_id' AS check_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failing_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'accepted:priority' AS check_name, CAST(count(*) FILTER (WHERE priority IS NOT NULL AND priority NOT IN ('low','medium','high','urgent')) AS BIGINT) AS failing_rows FROM support_tickets
UNION ALL
SELECT 'churn_events' AS table_name, 'not_null:churn_event_id' AS check_name, CAST(count(*) FILTER (WHERE churn_event_id IS NULL) AS BIGINT) AS failing_rows FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'not_null:account_id' AS check_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failing_rows FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'relationship:account_id' AS check_name, CAST(count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS BIGINT) AS failing_rows FROM churn_events
