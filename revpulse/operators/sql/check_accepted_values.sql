SELECT 'accounts' AS table_name, 'industry' AS column_name, industry AS value, CAST(count(*) AS BIGINT) AS occurrences FROM accounts WHERE industry IS NOT NULL AND industry NOT IN ('DevTools', 'EdTech', 'FinTech', 'HealthTech', 'Cybersecurity') GROUP BY industry
UNION ALL
SELECT 'accounts' AS table_name, 'plan_tier' AS column_name, plan_tier AS value, CAST(count(*) AS BIGINT) AS occurrences FROM accounts WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('Basic', 'Pro', 'Enterprise') GROUP BY plan_tier
UNION ALL
SELECT 'subscriptions' AS table_name, 'plan_tier' AS column_name, plan_tier AS value, CAST(count(*) AS BIGINT) AS occurrences FROM subscriptions WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('Basic', 'Pro', 'Enterprise') GROUP BY plan_tier
UNION ALL
SELECT 'subscriptions' AS table_name, 'billing_frequency' AS column_name, billing_frequency AS value, CAST(count(*) AS BIGINT) AS occurrences FROM subscriptions WHERE billing_frequency IS NOT NULL AND billing_frequency NOT IN ('monthly', 'annual') GROUP BY billing_frequency
UNION ALL
SELECT 'support_tickets' AS table_name, 'priority' AS column_name, priority AS value, CAST(count(*) AS BIGINT) AS occurrences FROM support_tickets WHERE priority IS NOT NULL AND priority NOT IN ('low', 'medium', 'high', 'urgent') GROUP BY priority
