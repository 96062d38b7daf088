-- uses: lines_with_sale_date, customer_history
SELECT ss_ticket_number, ss_customer_sk, ss_item_sk, ss_quantity, ss_net_paid, ss_gross_profit,
       sale_date, i_product_name, i_category, valid_from, country, customer_segment
FROM lines_with_sale_date
ASOF LEFT JOIN customer_history ON ss_customer_sk = customer_id AND (sale_date + 1)::TIMESTAMP > valid_from
