-- uses: enrich_order_lines
SELECT i_category,
       CASE WHEN ss_discount_pct IS NULL OR ss_discount_pct < 0 OR ss_discount_pct > 100 THEN 'unknown'
            WHEN ss_discount_pct = 0 THEN 'none' WHEN ss_discount_pct <= 10 THEN 'low'
            WHEN ss_discount_pct <= 25 THEN 'medium' WHEN ss_discount_pct <= 50 THEN 'high'
            ELSE 'clearance' END AS discount_band,
       count(*) AS line_count, count(*) FILTER (NOT is_profitable) AS unprofitable_lines,
       avg(ss_quantity) AS avg_quantity,
       coalesce(sum(ss_net_paid), 0) AS revenue, coalesce(sum(ss_gross_profit), 0) AS gross_profit
FROM enrich_order_lines
GROUP BY ALL
