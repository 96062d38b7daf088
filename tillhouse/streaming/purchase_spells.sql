-- uses: dated_lines
WITH marked AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY ss_customer_sk ORDER BY sale_date) > 30 AS after_break
    FROM dated_lines
    WHERE ss_customer_sk IS NOT NULL
)
SELECT ss_customer_sk, min(sale_date) AS first_day, max(sale_date) AS last_day,
       count(*) AS line_count, coalesce(sum(ss_net_paid), 0) AS spend
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY ss_customer_sk ORDER BY sale_date) AS spell
      FROM marked)
GROUP BY ss_customer_sk, spell
