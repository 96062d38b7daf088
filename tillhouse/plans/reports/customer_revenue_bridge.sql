-- uses: dated_lines
WITH active AS (
    SELECT ss_customer_sk, date_trunc('quarter', sale_date)::DATE AS quarter, coalesce(sum(ss_net_paid), 0) AS spend
    FROM dated_lines WHERE ss_customer_sk IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT ss_customer_sk, (quarter + INTERVAL 3 MONTH)::DATE AS quarter, spend AS spend_before FROM active
), firsts AS (
    SELECT ss_customer_sk, min(quarter) AS first_quarter FROM active GROUP BY ALL
)
SELECT quarter,
       CASE WHEN quarter = first_quarter THEN 'new' WHEN spend IS NULL THEN 'lapsed'
            WHEN spend_before IS NULL THEN 'returned' WHEN spend > spend_before THEN 'grew'
            WHEN spend < spend_before THEN 'shrank' ELSE 'steady' END AS movement,
       count(*) AS customers,
       coalesce(sum(spend_before), 0)::DECIMAL(38, 2) AS revenue_before,
       coalesce(sum(spend), 0)::DECIMAL(38, 2) AS revenue
FROM active FULL JOIN earlier USING (ss_customer_sk, quarter) JOIN firsts USING (ss_customer_sk)
WHERE quarter < DATE '2025-01-01'
GROUP BY ALL
