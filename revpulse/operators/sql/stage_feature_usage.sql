SELECT usage_id, subscription_id, usage_date, feature_name, usage_count, usage_duration_secs,
       error_count, is_beta_feature
FROM feature_usage
QUALIFY row_number() OVER (
    PARTITION BY usage_id
    ORDER BY usage_date DESC NULLS FIRST, subscription_id ASC NULLS LAST, feature_name ASC NULLS LAST,
             usage_count ASC NULLS LAST, usage_duration_secs ASC NULLS LAST, error_count ASC NULLS LAST,
             is_beta_feature ASC NULLS LAST) = 1
