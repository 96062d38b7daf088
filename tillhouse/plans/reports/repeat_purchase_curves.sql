-- uses: dated_lines
WITH purchases AS (
    SELECT ss_customer_sk, i_category, sale_date, min(sale_date) OVER (PARTITION BY ss_customer_sk) AS first_day
    FROM dated_lines
    WHERE ss_customer_sk IS NOT NULL AND ss_quantity > 0 AND sale_date <= DATE '2024-12-31'
), waits AS (
    SELECT DISTINCT ss_customer_sk, i_category, next_day,
           (coalesce(next_day, DATE '2024-12-31') - first_day)::INTEGER AS wait_days
    FROM purchases
    LEFT JOIN (SELECT ss_customer_sk, min(sale_date) AS next_day FROM purchases WHERE sale_date > first_day GROUP BY 1)
        USING (ss_customer_sk)
    WHERE sale_date = first_day
), steps AS (
    SELECT i_category, wait_days,
           sum(count(*)) OVER (PARTITION BY i_category ORDER BY wait_days DESC)::BIGINT AS at_risk,
           count(next_day) AS repeaters, count(*) - count(next_day) AS censored
    FROM waits
    GROUP BY i_category, wait_days
)
SELECT *, 1 - product(1 - repeaters / at_risk) OVER (PARTITION BY i_category ORDER BY wait_days) AS repeat_probability
FROM steps
