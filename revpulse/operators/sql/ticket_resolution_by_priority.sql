-- uses: ticket_facts
SELECT ticket_month, lower(trim(priority)) AS priority, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE closed_at IS NULL) AS BIGINT) AS open_tickets,
       CAST(median(first_response_time_minutes) AS DOUBLE) AS median_first_response_minutes,
       CASE WHEN count(resolution_time_hours) > 0 THEN CAST(sign(sum(resolution_time_hours))
            * ((2 * abs(CAST(sum(resolution_time_hours) * 100 AS HUGEINT)) + count(resolution_time_hours))
            // (2 * count(resolution_time_hours))) / 100.0 AS DOUBLE) END AS avg_resolution_hours,
       CAST(count(*) FILTER (WHERE escalation_flag) AS BIGINT) AS escalated_tickets,
       CAST(count(*) FILTER (WHERE resolution_speed_tier = 'very_slow') AS BIGINT) AS very_slow_tickets
FROM ticket_facts GROUP BY 1, 2
