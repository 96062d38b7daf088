WITH tickets AS (
    SELECT ss_customer_sk, count(*) AS lines, coalesce(sum(ss_net_paid), 0) AS value,
           min(ss_sold_date_sk)::BIGINT AS day
    FROM order_lines
    WHERE ss_customer_sk IS NOT NULL AND ss_ticket_number IS NOT NULL
    GROUP BY ss_customer_sk, ss_ticket_number
)
SELECT ss_customer_sk, count(*) AS tickets, avg(lines) AS avg_ticket_lines, avg(value) AS avg_ticket_value,
       max(value) AS max_ticket_value, median(gap) AS median_gap_days, max(gap) AS max_gap_days
FROM (SELECT *, nullif(day - lag(day) OVER (PARTITION BY ss_customer_sk ORDER BY day), 0) AS gap FROM tickets)
GROUP BY ss_customer_sk
