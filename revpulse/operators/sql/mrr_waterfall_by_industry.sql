-- uses: mrr_movements
SELECT m.report_month, a.industry, m.movement_type, CAST(count(DISTINCT m.account_id) AS BIGINT) AS account_count,
       CAST(sum(m.mrr_change) AS DECIMAL(28,2)) AS mrr_change
FROM mrr_movements m LEFT JOIN accounts a ON a.account_id = m.account_id
GROUP BY m.report_month, a.industry, m.movement_type
