-- uses: enrich_order_lines
SELECT i_item_sk, i_category, i_current_price, i_wholesale_cost, i_margin, total_profit,
       concat_ws(',',
                 CASE WHEN coalesce(i_current_price, 0) <= 0 THEN 'no_price' END,
                 CASE WHEN i_wholesale_cost IS NULL THEN 'no_cost' END,
                 CASE WHEN i_current_price > 0 AND i_wholesale_cost > i_current_price THEN 'cost_above_price' END,
                 CASE WHEN i_margin <> i_current_price - i_wholesale_cost THEN 'stale_margin' END,
                 CASE WHEN total_profit < 0 THEN 'sold_at_a_loss' END) AS findings
FROM products
LEFT JOIN (SELECT i_item_sk, sum(ss_gross_profit) AS total_profit FROM enrich_order_lines GROUP BY 1) USING (i_item_sk)
WHERE findings <> ''
