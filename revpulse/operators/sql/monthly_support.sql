-- uses: ticket_facts
SELECT account_id, ticket_month AS report_month, CAST(count(DISTINCT ticket_id) AS BIGINT) AS support_tickets_count,
       CASE WHEN count(satisfaction_score) > 0 THEN CAST(sign(sum(satisfaction_score))
            * ((2 * 100 * abs(CAST(sum(satisfaction_score) AS HUGEINT)) + count(satisfaction_score))
            // (2 * count(satisfaction_score))) / 100.0 AS DOUBLE) END AS avg_satisfaction_score,
       CAST(count(*) FILTER (WHERE escalation_flag) AS BIGINT) AS escalation_count,
       CAST(count(*) FILTER (WHERE satisfaction_score < 3) AS BIGINT) AS low_satisfaction_tickets,
       CASE WHEN count(resolution_time_hours) > 0 THEN CAST(sign(sum(resolution_time_hours))
            * ((2 * abs(CAST(sum(resolution_time_hours) * 100 AS HUGEINT)) + 10 * count(resolution_time_hours))
            // (20 * count(resolution_time_hours))) / 10.0 AS DOUBLE) END AS avg_resolution_hours,
       max(resolution_speed_tier) AS slowest_resolution_tier
FROM ticket_facts WHERE account_id IS NOT NULL GROUP BY 1, 2
