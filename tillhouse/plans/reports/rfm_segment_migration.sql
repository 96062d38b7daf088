-- uses: dated_lines
WITH measures AS (
    SELECT quarter_end, ss_customer_sk AS buyer,
           count(ss_ticket_number) AS orders, sum(ss_net_paid) AS spend, max(sale_date) AS last_day
    FROM dated_lines
    JOIN unnest(['2023-12-31', '2024-03-31', '2024-06-30', '2024-09-30', '2024-12-31']::DATE[]) ends (quarter_end)
      ON sale_date <= quarter_end
    GROUP BY ALL
), scored AS (
    SELECT quarter_end, buyer,
           ntile(5) OVER (PARTITION BY quarter_end ORDER BY last_day DESC, buyer NULLS FIRST)
           + ntile(5) OVER (PARTITION BY quarter_end ORDER BY orders, buyer NULLS FIRST)
           + ntile(5) OVER (PARTITION BY quarter_end ORDER BY spend NULLS FIRST, buyer NULLS FIRST) AS rfm_score,
           CASE WHEN rfm_score >= 13 THEN 'champions' WHEN rfm_score >= 10 THEN 'loyal_customers'
                WHEN rfm_score >= 7 THEN 'potential_loyalists' WHEN rfm_score >= 5 THEN 'at_risk'
                ELSE 'lost' END AS rfm_segment
    FROM measures
), moves AS (
    SELECT *, lag(rfm_segment) OVER (PARTITION BY buyer ORDER BY quarter_end) AS from_segment FROM scored
)
SELECT quarter_end, from_segment, rfm_segment AS to_segment, count(*) AS customers
FROM moves
WHERE buyer IS NOT NULL AND quarter_end > DATE '2023-12-31'
GROUP BY ALL
