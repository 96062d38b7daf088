-- uses: curate_customer_360, curate_product_metrics
SELECT (SELECT coalesce(sum(ss_net_paid), 0) FROM order_lines) AS line_revenue,
       (SELECT coalesce(sum(total_revenue), 0) FROM curate_product_metrics) AS product_revenue,
       (SELECT coalesce(sum(total_spend), 0) FROM curate_customer_360) AS customer_360_revenue,
       (SELECT coalesce(sum(ss_net_paid), 0) FROM order_lines WHERE ss_customer_sk IS NULL) AS anonymous_revenue,
       (SELECT coalesce(sum(ss_net_paid), 0) FROM order_lines ANTI JOIN raw_customers ON ss_customer_sk = col0
        WHERE ss_customer_sk IS NOT NULL) AS unknown_customer_revenue,
       (SELECT coalesce(sum(total_spend), 0) FROM (
            SELECT total_spend FROM curate_customer_360 QUALIFY row_number() OVER (PARTITION BY c_customer_sk) > 1
       )) AS repeated_revenue
