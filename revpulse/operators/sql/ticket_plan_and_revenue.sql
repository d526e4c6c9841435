-- For each ticket and subscription: the newest change up to the ticket, else the subscription's own row.
WITH x_versions AS (
    SELECT subscription_id, NULL::TIMESTAMP AS updated_at, false AS gone, account_id, start_date, end_date, plan_tier, mrr_amount, is_trial
    FROM subscriptions WHERE subscription_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY account_id DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, plan_tier DESC NULLS LAST, seats DESC NULLS LAST, mrr_amount DESC NULLS LAST, arr_amount DESC NULLS LAST, is_trial DESC NULLS LAST) = 1
    UNION ALL
    SELECT subscription_id, updated_at, lower(trim(change_type)) = 'delete', account_id, start_date, end_date, plan_tier, mrr_amount, is_trial
    FROM subscription_updates WHERE subscription_id IS NOT NULL AND lower(trim(change_type)) IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY subscription_id, updated_at ORDER BY lower(trim(change_type)) = 'delete' DESC, account_id DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, plan_tier DESC NULLS LAST, seats DESC NULLS LAST, mrr_amount DESC NULLS LAST, arr_amount DESC NULLS LAST, is_trial DESC NULLS LAST) = 1
),
x_owned AS (SELECT DISTINCT account_id, subscription_id FROM x_versions),
x_seen AS (
    SELECT t.ticket_id, t.submitted_at, t.account_id AS asked, v.*
    FROM support_tickets t JOIN x_owned o ON o.account_id = t.account_id
    JOIN x_versions v ON v.subscription_id = o.subscription_id AND (v.updated_at IS NULL OR v.updated_at <= t.submitted_at)
    QUALIFY row_number() OVER (PARTITION BY t.ticket_id, v.subscription_id ORDER BY v.updated_at DESC NULLS LAST) = 1
),
x_paid AS (
    SELECT ticket_id, max(plan_tier) AS plan_tier, count(*) AS n, sum(mrr_amount) AS mrr FROM x_seen
    WHERE account_id = asked AND NOT gone AND NOT is_trial AND mrr_amount > 0 AND start_date <= submitted_at::DATE
      AND (end_date IS NULL OR end_date > submitted_at::DATE)
    GROUP BY ticket_id
)
SELECT t.ticket_id, t.account_id, t.submitted_at, p.plan_tier, coalesce(p.n, 0)::BIGINT AS active_subscriptions, coalesce(p.mrr, 0) AS mrr
FROM support_tickets t LEFT JOIN x_paid p ON p.ticket_id = t.ticket_id
