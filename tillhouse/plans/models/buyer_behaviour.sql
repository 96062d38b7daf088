-- uses: dated_lines
SELECT ss_customer_sk, (DATE '2025-01-01' - max(sale_date))::INTEGER AS recency_days,
       count(ss_ticket_number) AS total_orders, coalesce(sum(ss_net_paid), 0) AS total_spend
FROM dated_lines
WHERE ss_customer_sk IS NOT NULL
GROUP BY ss_customer_sk
