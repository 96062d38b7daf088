-- uses: dated_lines
SELECT *,
       sum(day_spend) OVER recent AS spend_90d,
       count(*) OVER recent AS active_days_90d,
       sum(day_spend) OVER so_far AS spend_to_date,
       (sale_date - lag(sale_date) OVER so_far)::INTEGER AS days_since_previous
FROM (
    SELECT ss_customer_sk, sale_date, coalesce(sum(ss_net_paid), 0) AS day_spend
    FROM dated_lines
    WHERE ss_customer_sk IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY ss_customer_sk ORDER BY sale_date),
       recent AS (PARTITION BY ss_customer_sk ORDER BY sale_date RANGE INTERVAL 89 DAY PRECEDING)
