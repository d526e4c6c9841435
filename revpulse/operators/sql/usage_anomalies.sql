-- uses: usage_facts
WITH d AS (
    SELECT account_id, usage_date, sum(usage_count) AS day_usage
    FROM usage_facts WHERE account_id IS NOT NULL GROUP BY 1, 2
),
b AS (
    SELECT d.account_id, d.usage_date, d.day_usage,
           (SELECT coalesce(sum(p.day_usage), 0) FROM d p WHERE p.account_id = d.account_id
              AND p.usage_date >= d.usage_date - 28 AND p.usage_date < d.usage_date) AS prior_sum
    FROM d
)
SELECT account_id, usage_date, CAST(day_usage AS BIGINT) AS day_usage, CAST(prior_sum AS DOUBLE) / 28.0 AS baseline
FROM b WHERE prior_sum > 0 AND day_usage * 28 > 3 * prior_sum
