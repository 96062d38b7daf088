SELECT *,
       row_number() OVER best_first AS revenue_position,
       sum(total_revenue) OVER best_first AS cumulative_revenue,
       cumulative_revenue::DOUBLE / sum(total_revenue) OVER () AS cumulative_share,
       CASE WHEN 100 * (cumulative_revenue - total_revenue) < 80 * sum(total_revenue) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - total_revenue) < 95 * sum(total_revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT ss_item_sk, sum(ss_net_paid) AS total_revenue FROM order_lines GROUP BY ALL)
WHERE ss_item_sk IS NOT NULL AND total_revenue > 0
WINDOW best_first AS (ORDER BY total_revenue DESC, ss_item_sk)
