-- uses: dated_lines
WITH habits AS (
    SELECT ss_customer_sk, ss_item_sk, i_product_name, count(DISTINCT sale_date) AS purchase_days,
           max(sale_date) AS last_bought,
           ceil((max(sale_date) - min(sale_date)) / (count(DISTINCT sale_date) - 1))::INTEGER AS interval_days
    FROM dated_lines
    WHERE ss_customer_sk IS NOT NULL AND is_active AND ss_quantity > 0 AND sale_date < DATE '2025-01-01'
    GROUP BY ALL
    HAVING purchase_days >= 3
)
SELECT *, last_bought + interval_days AS due_date
FROM habits
WHERE DATE '2025-01-01' - due_date BETWEEN -7 AND interval_days
