SELECT order_lines.*,
       concat_ws(',',
           CASE WHEN ss_ticket_number IS NULL THEN 'no_ticket' END,
           CASE WHEN ss_sold_date_sk IS NULL THEN 'no_date' END,
           CASE WHEN i_item_sk IS NULL THEN 'unknown_item' END,
           CASE WHEN ss_quantity IS NULL OR ss_sales_price IS NULL OR ss_net_paid IS NULL THEN 'no_amount' END,
           CASE WHEN ss_discount_pct < 0 OR ss_discount_pct > 100 THEN 'bad_discount' END,
           CASE WHEN has_missing_customer <> (ss_customer_sk IS NULL) THEN 'wrong_customer_flag' END) AS reasons
FROM order_lines LEFT JOIN products ON ss_item_sk = i_item_sk
WHERE reasons <> ''
