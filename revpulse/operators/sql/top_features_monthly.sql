-- uses: feature_adoption_monthly
SELECT report_month, CAST(rnk AS INTEGER) AS rank, feature, total_usage_count
FROM (SELECT *, row_number() OVER (PARTITION BY report_month ORDER BY total_usage_count DESC, feature ASC) AS rnk
      FROM feature_adoption_monthly)
WHERE rnk <= 5
