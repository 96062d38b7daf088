-- uses: dated_lines
SELECT CASE grouping(i_category, sale_year, sale_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'category' ELSE 'total' END AS group_level,
       i_category, sale_year, sale_month,
       count(*) AS line_count, count(DISTINCT ss_ticket_number) AS tickets, count(DISTINCT ss_customer_sk) AS buyers,
       coalesce(sum(ss_net_paid), 0) AS revenue, coalesce(sum(ss_gross_profit), 0) AS gross_profit
FROM (SELECT * REPLACE (month(sale_date)::INTEGER AS sale_month), year(sale_date)::INTEGER AS sale_year
      FROM dated_lines)
GROUP BY ROLLUP (i_category, sale_year, sale_month)
HAVING line_count > 0
