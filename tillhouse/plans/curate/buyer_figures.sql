-- uses: customer_order_stats, rfm_scores, customer_revenue_rank, preferred_category
SELECT ss_customer_sk, stats.total_orders, stats.total_spend, avg_order_value, total_items_bought,
       total_gross_profit, unique_categories, unprofitable_orders, r_score, f_score, m_score, rfm_score,
       rfm_segment, revenue_rank, revenue_percentile, preferred_category, preferred_category_spend
FROM customer_order_stats stats
JOIN rfm_scores USING (ss_customer_sk)
JOIN customer_revenue_rank USING (ss_customer_sk)
JOIN preferred_category USING (ss_customer_sk)
