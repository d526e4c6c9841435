WITH x_base AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY account_id DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, plan_tier DESC NULLS LAST, seats DESC NULLS LAST, mrr_amount DESC NULLS LAST, arr_amount DESC NULLS LAST, is_trial DESC NULLS LAST, upgrade_flag DESC NULLS LAST, downgrade_flag DESC NULLS LAST, churn_flag DESC NULLS LAST, billing_frequency DESC NULLS LAST, auto_renew_flag DESC NULLS LAST) AS rn
        FROM subscriptions WHERE subscription_id IS NOT NULL)
    WHERE rn = 1
),
x_changes AS (
    SELECT *, lower(trim(change_type)) AS kind FROM subscription_updates
    WHERE subscription_id IS NOT NULL AND lower(trim(change_type)) IN ('insert', 'update', 'delete')
),
x_win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id
                                     ORDER BY updated_at DESC NULLS LAST, (kind = 'delete') DESC, account_id DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, plan_tier DESC NULLS LAST, seats DESC NULLS LAST, mrr_amount DESC NULLS LAST, arr_amount DESC NULLS LAST, is_trial DESC NULLS LAST, upgrade_flag DESC NULLS LAST, downgrade_flag DESC NULLS LAST, churn_flag DESC NULLS LAST, billing_frequency DESC NULLS LAST, auto_renew_flag DESC NULLS LAST) AS rn
        FROM x_changes)
    WHERE rn = 1
)
SELECT coalesce(w.subscription_id, b.subscription_id) AS subscription_id,
       CASE WHEN w.subscription_id IS NOT NULL THEN w.account_id ELSE b.account_id END AS account_id, CASE WHEN w.subscription_id IS NOT NULL THEN w.start_date ELSE b.start_date END AS start_date, CASE WHEN w.subscription_id IS NOT NULL THEN w.end_date ELSE b.end_date END AS end_date, CASE WHEN w.subscription_id IS NOT NULL THEN w.plan_tier ELSE b.plan_tier END AS plan_tier, CASE WHEN w.subscription_id IS NOT NULL THEN w.seats ELSE b.seats END AS seats, CASE WHEN w.subscription_id IS NOT NULL THEN w.mrr_amount ELSE b.mrr_amount END AS mrr_amount, CASE WHEN w.subscription_id IS NOT NULL THEN w.arr_amount ELSE b.arr_amount END AS arr_amount, CASE WHEN w.subscription_id IS NOT NULL THEN w.is_trial ELSE b.is_trial END AS is_trial, CASE WHEN w.subscription_id IS NOT NULL THEN w.upgrade_flag ELSE b.upgrade_flag END AS upgrade_flag, CASE WHEN w.subscription_id IS NOT NULL THEN w.downgrade_flag ELSE b.downgrade_flag END AS downgrade_flag, CASE WHEN w.subscription_id IS NOT NULL THEN w.churn_flag ELSE b.churn_flag END AS churn_flag, CASE WHEN w.subscription_id IS NOT NULL THEN w.billing_frequency ELSE b.billing_frequency END AS billing_frequency, CASE WHEN w.subscription_id IS NOT NULL THEN w.auto_renew_flag ELSE b.auto_renew_flag END AS auto_renew_flag,
       w.updated_at AS last_updated_at
FROM x_base b FULL OUTER JOIN x_win w ON b.subscription_id = w.subscription_id
WHERE coalesce(w.kind, '') <> 'delete'
