SELECT 'feature_usage.subscription_id' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT subscription_id) FILTER (WHERE subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)) AS BIGINT) AS orphan_keys
FROM feature_usage
UNION ALL
SELECT 'support_tickets.account_id', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS BIGINT),
       CAST(count(DISTINCT account_id) FILTER (WHERE account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS BIGINT)
FROM support_tickets
