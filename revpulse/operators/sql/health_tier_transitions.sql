-- uses: health_scorecard
WITH x_cur AS (SELECT account_id, report_month, health_tier FROM health_scorecard),
x_pairs AS (
    SELECT c.report_month, coalesce(p.health_tier, 'absent') AS from_tier, c.health_tier AS to_tier
    FROM x_cur c LEFT JOIN x_cur p
      ON p.account_id = c.account_id AND p.report_month = CAST(c.report_month - INTERVAL 1 MONTH AS DATE)
    UNION ALL
    SELECT CAST(p.report_month + INTERVAL 1 MONTH AS DATE), p.health_tier, 'absent'
    FROM x_cur p
    WHERE NOT EXISTS (SELECT 1 FROM x_cur c WHERE c.account_id = p.account_id
                      AND c.report_month = CAST(p.report_month + INTERVAL 1 MONTH AS DATE))
)
SELECT report_month, from_tier, to_tier, CAST(count(*) AS BIGINT) AS accounts FROM x_pairs GROUP BY 1, 2, 3
