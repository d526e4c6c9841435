WITH x_follow AS (
    SELECT account_id, submitted_at AS at, 0 AS rank, 'ticket' AS kind, ticket_id AS id FROM support_tickets
    UNION ALL
    SELECT account_id, updated_at, 1, 'subscription_change', subscription_id FROM subscription_updates
)
SELECT t.ticket_id, t.account_id, t.submitted_at, f.kind AS follow_up_type, f.id AS follow_up_id, f.at AS follow_up_at
FROM support_tickets t JOIN x_follow f
  ON f.account_id = t.account_id AND f.at > t.submitted_at AND f.at <= t.submitted_at + INTERVAL 24 HOURS
WHERE t.escalation_flag
QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY f.at, f.rank, f.id) = 1
