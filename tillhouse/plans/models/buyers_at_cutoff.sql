-- uses: dated_lines
SELECT ss_customer_sk,
       min(days_before) FILTER (days_before > 0)::INTEGER AS recency_days,
       count(*) FILTER (sale_date BETWEEN '2024-10-03' AND '2024-12-31') = 0 AS churned,
       coalesce(sum(ss_net_paid) FILTER (days_before BETWEEN 1 AND 90), 0) AS previous_spend,
       coalesce(sum(ss_net_paid) FILTER (sale_date BETWEEN '2024-10-03' AND '2024-12-31'), 0) AS actual_spend
FROM (SELECT *, DATE '2024-10-03' - sale_date AS days_before FROM dated_lines)
WHERE ss_customer_sk IS NOT NULL
GROUP BY ss_customer_sk
HAVING max(days_before) > 0
