-- uses: health_scorecard
WITH x AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY report_month DESC) AS rn,
           count(*) OVER (PARTITION BY account_id) AS k
    FROM health_scorecard
    WHERE health_score IS NOT NULL AND report_month <= CAST(date_trunc('month', @AS_OF) AS DATE)
)
SELECT account_id, report_month AS latest_month, health_score, health_tier,
       CAST(datediff('month', report_month, CAST(date_trunc('month', @AS_OF) AS DATE)) AS INTEGER) AS months_since,
       CAST(k AS BIGINT) AS scored_months
FROM x WHERE rn = 1
