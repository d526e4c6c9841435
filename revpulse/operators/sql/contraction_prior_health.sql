-- uses: prior_month_health_movements
WITH x AS (
    SELECT report_month, movement_type, count(*) AS n, count(prior_health_score) AS k,
           CAST(sum(CAST(prior_health_score * 100 AS BIGINT)) AS HUGEINT) AS s100,
           count(*) FILTER (WHERE prior_health_tier = 'critical') AS c
    FROM prior_month_health_movements GROUP BY 1, 2
)
SELECT report_month, movement_type, CAST(n AS BIGINT) AS account_count, CAST(k AS BIGINT) AS scored_accounts,
       CASE WHEN k > 0 THEN CAST(sign(s100) * ((2 * 10 * abs(s100) + k) // (2 * k)) / 1000.0 AS DOUBLE) END
       AS avg_prior_health_score,
       CAST(c AS BIGINT) AS critical_prior_accounts
FROM x
