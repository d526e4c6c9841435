-- uses: subscription_spine
SELECT subscription_id, report_month, mrr_amount FROM subscription_spine WHERE mrr_amount < 0
