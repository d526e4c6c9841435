-- uses: snapshot_subscription_history
SELECT * EXCLUDE (is_current) FROM snapshot_subscription_history
WHERE coalesce(valid_from <= TIMESTAMP '2024-10-01', true) AND coalesce(valid_to > TIMESTAMP '2024-10-01', true)
