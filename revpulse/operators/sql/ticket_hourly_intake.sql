SELECT CAST(date_trunc('hour', submitted_at) AS TIMESTAMP) AS hour_start, lower(trim(priority)) AS priority,
       CAST(count(*) AS BIGINT) AS tickets, CAST(count(*) FILTER (WHERE escalation_flag) AS BIGINT) AS escalated
FROM support_tickets GROUP BY 1, 2
