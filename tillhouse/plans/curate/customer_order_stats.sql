-- uses: enrich_order_lines
SELECT ss_customer_sk,
       count(ss_ticket_number) AS total_orders,
       sum(ss_net_paid) AS total_spend,
       avg(ss_net_paid) AS avg_order_value,
       sum(ss_quantity)::BIGINT AS total_items_bought,
       sum(ss_gross_profit) AS total_gross_profit,
       count(DISTINCT i_category) AS unique_categories,
       max(ss_sold_date_sk) AS last_purchase_date_sk,
       min(ss_sold_date_sk) AS first_purchase_date_sk,
       count(*) FILTER (NOT is_profitable) AS unprofitable_orders,
       count(*) FILTER (has_missing_customer) AS anonymous_orders
FROM enrich_order_lines
GROUP BY ss_customer_sk
