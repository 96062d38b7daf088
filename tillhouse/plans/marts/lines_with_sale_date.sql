-- uses: enrich_order_lines
SELECT *,
       CASE WHEN ss_sold_date_sk BETWEEN 2460311 + (DATE '1900-01-01' - DATE '2024-01-01')
                                     AND 2460311 + (DATE '2999-12-31' - DATE '2024-01-01')
            THEN DATE '2024-01-01' + (ss_sold_date_sk - 2460311) END AS sale_date
FROM enrich_order_lines
