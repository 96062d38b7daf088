-- uses: enrich_order_lines
WITH totals AS (
    SELECT ss_item_sk, i_product_name, i_category, i_current_price, i_wholesale_cost,
           count(ss_ticket_number) AS total_sales,
           sum(ss_quantity)::BIGINT AS total_units_sold,
           sum(ss_net_paid) AS total_revenue,
           sum(ss_gross_profit) AS total_profit,
           avg(ss_sales_price) AS avg_selling_price,
           avg(ss_discount_pct) AS avg_discount_pct,
           count(DISTINCT ss_customer_sk) AS unique_customers
    FROM enrich_order_lines
    GROUP BY ALL
), in_cents AS (
    SELECT *, (total_profit * 100)::HUGEINT AS p, nullif(total_revenue * 100, 0)::HUGEINT AS r FROM totals
)
SELECT * EXCLUDE (p, r) REPLACE (nullif(i_category, '') AS i_category),
       (sign(p) * sign(r) * ((20000 * abs(p) + abs(r)) // (2 * abs(r))))::DECIMAL(35, 0) * 0.01 AS profit_margin_pct,
       TIMESTAMP '2025-01-01 02:00:00' AS curated_at,
       rank() OVER (PARTITION BY in_cents.i_category ORDER BY total_revenue DESC NULLS LAST)::INTEGER AS category_rank,
       category_rank <= 10 AS is_top_10_in_category
FROM in_cents
