-- uses: customer_order_stats
SELECT ss_customer_sk, total_orders, unprofitable_orders, total_spend, avg_order_value, total_items_bought,
       first_purchase_date_sk, last_purchase_date_sk
FROM customer_order_stats
