-- uses: usage_facts
SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS report_month,
       CAST(count(DISTINCT usage_id) AS BIGINT) AS feature_events,
       CAST(sum(usage_count) AS BIGINT) AS total_usage_count, CAST(sum(error_count) AS BIGINT) AS total_error_count,
       CAST(count(*) FILTER (WHERE is_beta_feature) AS BIGINT) AS beta_feature_events,
       CAST(sign(sum(usage_duration_secs)) * ((2 * 100 * abs(CAST(sum(usage_duration_secs) AS HUGEINT)) + 60) // 120)
            / 100.0 AS DECIMAL(28,2)) AS total_usage_duration_mins
FROM usage_facts WHERE account_id IS NOT NULL GROUP BY 1, 2
