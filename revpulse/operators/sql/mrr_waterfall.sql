-- uses: mrr_movements
SELECT report_month, movement_type, CAST(count(DISTINCT account_id) AS BIGINT) AS account_count,
       CAST(sum(mrr_change) AS DECIMAL(28,2)) AS mrr_change
FROM mrr_movements GROUP BY report_month, movement_type
