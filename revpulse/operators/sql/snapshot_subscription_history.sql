WITH x_base AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY account_id DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, plan_tier DESC NULLS LAST, seats DESC NULLS LAST, mrr_amount DESC NULLS LAST, arr_amount DESC NULLS LAST, is_trial DESC NULLS LAST, upgrade_flag DESC NULLS LAST, downgrade_flag DESC NULLS LAST, churn_flag DESC NULLS LAST, billing_frequency DESC NULLS LAST, auto_renew_flag DESC NULLS LAST) AS rn
        FROM subscriptions WHERE subscription_id IS NOT NULL)
    WHERE rn = 1
),
x_changes AS (
    SELECT *, lower(trim(change_type)) = 'delete' AS is_delete FROM subscription_updates
    WHERE subscription_id IS NOT NULL AND lower(trim(change_type)) IN ('insert', 'update', 'delete')
),
x_instants AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id, updated_at ORDER BY is_delete DESC, account_id DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, plan_tier DESC NULLS LAST, seats DESC NULLS LAST, mrr_amount DESC NULLS LAST, arr_amount DESC NULLS LAST, is_trial DESC NULLS LAST, upgrade_flag DESC NULLS LAST, downgrade_flag DESC NULLS LAST, churn_flag DESC NULLS LAST, billing_frequency DESC NULLS LAST, auto_renew_flag DESC NULLS LAST) AS rn
        FROM x_changes)
    WHERE rn = 1
),
x_events AS (
    SELECT subscription_id, CAST(NULL AS TIMESTAMP) AS updated_at, false AS is_delete, plan_tier, seats, mrr_amount, end_date, is_trial FROM x_base
    UNION ALL
    SELECT subscription_id, updated_at, is_delete, plan_tier, seats, mrr_amount, end_date, is_trial FROM x_instants
),
x_lagged AS (
    SELECT *, lag(is_delete) OVER w AS p_delete, lag(plan_tier) OVER w AS p_plan_tier, lag(seats) OVER w AS p_seats, lag(mrr_amount) OVER w AS p_mrr_amount, lag(end_date) OVER w AS p_end_date, lag(is_trial) OVER w AS p_is_trial
    FROM x_events
    WINDOW w AS (PARTITION BY subscription_id ORDER BY updated_at ASC NULLS FIRST)
),
x_marked AS (
    SELECT *,
           NOT is_delete AND (p_delete IS NULL OR p_delete OR NOT (plan_tier IS NOT DISTINCT FROM p_plan_tier AND seats IS NOT DISTINCT FROM p_seats AND mrr_amount IS NOT DISTINCT FROM p_mrr_amount AND end_date IS NOT DISTINCT FROM p_end_date AND is_trial IS NOT DISTINCT FROM p_is_trial)) AS opens,
           is_delete AND p_delete IS NOT NULL AND NOT p_delete AS closes
    FROM x_lagged
),
x_bounds AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY subscription_id ORDER BY updated_at ASC NULLS FIRST) AS valid_to
    FROM x_marked WHERE opens OR closes
)
SELECT subscription_id, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current, plan_tier, seats, mrr_amount, end_date, is_trial
FROM x_bounds WHERE opens
