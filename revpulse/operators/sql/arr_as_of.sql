SELECT account_id, CAST(count(*) AS BIGINT) AS active_subscriptions,
       CAST(sum(mrr_amount) AS DECIMAL(28,2)) AS mrr, CAST(sum(arr_amount) AS DECIMAL(28,2)) AS arr
FROM subscriptions
WHERE is_trial = false AND mrr_amount > 0 AND start_date <= @AS_OF AND (end_date IS NULL OR end_date > @AS_OF)
  AND account_id IS NOT NULL
GROUP BY account_id
