-- uses: dated_lines
SELECT p.i_item_sk, p.i_product_name, p.i_category,
       max(sale_date) AS last_sale_date,
       (DATE '2025-01-01' - max(sale_date))::INTEGER AS idle_days,
       coalesce(sum(ss_quantity), 0)::BIGINT AS units_sold
FROM products p
LEFT JOIN dated_lines ON ss_item_sk = p.i_item_sk AND ss_quantity > 0 AND sale_date <= DATE '2024-12-31'
WHERE p.is_active
GROUP BY ALL
HAVING last_sale_date IS NULL OR last_sale_date < DATE '2024-10-03'
