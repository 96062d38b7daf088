-- uses: customer_order_stats
SELECT ss_customer_sk, total_orders, total_spend, last_purchase_date_sk,
       ntile(5) OVER (ORDER BY last_purchase_date_sk DESC NULLS LAST, ss_customer_sk NULLS FIRST)::INTEGER AS r_score,
       ntile(5) OVER (ORDER BY total_orders, ss_customer_sk NULLS FIRST)::INTEGER AS f_score,
       ntile(5) OVER (ORDER BY total_spend NULLS FIRST, ss_customer_sk NULLS FIRST)::INTEGER AS m_score,
       r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score >= 13 THEN 'champions' WHEN rfm_score >= 10 THEN 'loyal_customers'
            WHEN rfm_score >= 7 THEN 'potential_loyalists' WHEN rfm_score >= 5 THEN 'at_risk'
            ELSE 'lost' END AS rfm_segment
FROM customer_order_stats
