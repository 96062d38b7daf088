-- uses: customer_identity_clusters
WITH households AS (
    SELECT coalesce(cluster_id, ss_customer_sk) AS cluster_id, count(DISTINCT ss_customer_sk) AS buying_accounts,
           count(ss_ticket_number) AS total_orders, sum(ss_net_paid) AS total_spend,
           max(ss_sold_date_sk) AS last_purchase_date_sk
    FROM order_lines LEFT JOIN customer_identity_clusters ON ss_customer_sk = customer_id
    WHERE ss_customer_sk IS NOT NULL
    GROUP BY 1
)
SELECT *,
       ntile(5) OVER (ORDER BY last_purchase_date_sk NULLS FIRST, cluster_id)::INTEGER AS r_score,
       ntile(5) OVER (ORDER BY total_orders, cluster_id)::INTEGER AS f_score,
       ntile(5) OVER (ORDER BY total_spend NULLS FIRST, cluster_id)::INTEGER AS m_score,
       r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score >= 13 THEN 'champions' WHEN rfm_score >= 10 THEN 'loyal_customers'
            WHEN rfm_score >= 7 THEN 'potential_loyalists' WHEN rfm_score >= 5 THEN 'at_risk'
            ELSE 'lost' END AS rfm_segment
FROM households
