-- uses: dated_lines
WITH calendar AS (
    SELECT i_category,
           unnest((SELECT generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH) FROM dated_lines))::DATE
               AS sale_month
    FROM (SELECT DISTINCT i_category FROM dated_lines)
), series AS (
    SELECT c.i_category, c.sale_month, coalesce(sum(ss_net_paid), 0) AS revenue
    FROM calendar c
    LEFT JOIN dated_lines l ON c.i_category IS NOT DISTINCT FROM l.i_category AND c.sale_month = l.sale_month
    GROUP BY ALL
)
SELECT *,
       avg(revenue) OVER (in_order ROWS 2 PRECEDING) AS avg_revenue_3m,
       lag(revenue, 12) OVER in_order AS revenue_year_before,
       CASE WHEN revenue_year_before > 0
            THEN (revenue - revenue_year_before)::DOUBLE / revenue_year_before END AS yoy_growth
FROM series
WINDOW in_order AS (PARTITION BY i_category ORDER BY sale_month)
