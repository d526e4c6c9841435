-- uses: account_dimension, churn_facts, health_scorecard, health_summary, mrr_summary, mrr_waterfall, stage_feature_usage, stage_subscriptions, subscription_facts, subscription_spine, ticket_facts, usage_facts
SELECT 'stg_accounts' AS model_name, 'staging' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM accounts
UNION ALL
SELECT 'stg_subscriptions' AS model_name, 'staging' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM stage_subscriptions
UNION ALL
SELECT 'stg_feature_usage' AS model_name, 'staging' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM stage_feature_usage
UNION ALL
SELECT 'stg_support_tickets' AS model_name, 'staging' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM support_tickets
UNION ALL
SELECT 'stg_churn_events' AS model_name, 'staging' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM churn_events
UNION ALL
SELECT 'account_dimension' AS model_name, 'transform' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM account_dimension
UNION ALL
SELECT 'subscription_facts' AS model_name, 'transform' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM subscription_facts
UNION ALL
SELECT 'usage_facts' AS model_name, 'transform' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM usage_facts
UNION ALL
SELECT 'ticket_facts' AS model_name, 'transform' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM ticket_facts
UNION ALL
SELECT 'churn_facts' AS model_name, 'transform' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM churn_facts
UNION ALL
SELECT 'subscription_spine' AS model_name, 'transform' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM subscription_spine
UNION ALL
SELECT 'health_scorecard' AS model_name, 'transform' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM health_scorecard
UNION ALL
SELECT 'mrr_waterfall' AS model_name, 'reporting' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM mrr_waterfall
UNION ALL
SELECT 'mrr_summary' AS model_name, 'reporting' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM mrr_summary
UNION ALL
SELECT 'health_summary' AS model_name, 'reporting' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM health_summary
