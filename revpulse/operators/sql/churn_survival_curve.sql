-- uses: account_monthly_mrr
WITH x_h AS (SELECT CAST(date_trunc('month', @AS_OF) AS DATE) AS h),
x_f AS (SELECT account_id, min(report_month) AS f FROM account_monthly_mrr GROUP BY account_id),
x_gap AS (
    SELECT f.account_id, f.f,
           (SELECT min(CAST(a.report_month + INTERVAL 1 MONTH AS DATE)) FROM account_monthly_mrr a
            WHERE a.account_id = f.account_id AND a.report_month >= f.f
              AND NOT EXISTS (SELECT 1 FROM account_monthly_mrr b WHERE b.account_id = a.account_id
                              AND b.report_month = CAST(a.report_month + INTERVAL 1 MONTH AS DATE))) AS g
    FROM x_f f, x_h WHERE f.f <= x_h.h
),
x_t AS (
    SELECT CASE WHEN g <= h THEN datediff('month', f, g) ELSE datediff('month', f, h) + 1 END AS t,
           g <= h AS event
    FROM x_gap, x_h
),
x_k AS (SELECT unnest(generate_series(1, (SELECT max(t) FROM x_t))) AS k),
x_r AS (
    SELECT k, (SELECT count(*) FROM x_t WHERE t >= k) AS at_risk,
           (SELECT count(*) FROM x_t WHERE t = k AND event) AS events
    FROM x_k
)
SELECT CAST(k AS INTEGER) AS months_since, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
       exp(sum(ln(1.0 - events / at_risk)) OVER (ORDER BY k)) AS survival
FROM x_r
