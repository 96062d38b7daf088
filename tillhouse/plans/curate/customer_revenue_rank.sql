-- uses: customer_order_stats
SELECT ss_customer_sk, total_spend,
       rank() OVER by_spend::INTEGER AS revenue_rank,
       percent_rank() OVER by_spend AS revenue_percentile
FROM customer_order_stats
WINDOW by_spend AS (ORDER BY total_spend DESC NULLS LAST)
