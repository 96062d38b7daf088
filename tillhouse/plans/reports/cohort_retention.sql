-- uses: dated_lines
WITH placed AS (
    SELECT *, min(sale_month) OVER (PARTITION BY ss_customer_sk) AS cohort_month
    FROM dated_lines
    WHERE ss_customer_sk IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT ss_customer_sk) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, sale_month)::INTEGER AS months_since,
       cohort_size,
       count(DISTINCT ss_customer_sk) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(ss_net_paid), 0) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
