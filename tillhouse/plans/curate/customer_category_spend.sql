-- uses: enrich_order_lines
SELECT *,
       rank() OVER (buyer ORDER BY category_spend DESC NULLS LAST)::INTEGER AS cat_rank,
       CASE WHEN sum(category_spend) OVER buyer > 0
            THEN category_spend::DOUBLE / sum(category_spend) OVER buyer END AS spend_share
FROM (SELECT ss_customer_sk, i_category, sum(ss_net_paid) AS category_spend FROM enrich_order_lines GROUP BY ALL)
WINDOW buyer AS (PARTITION BY ss_customer_sk)
