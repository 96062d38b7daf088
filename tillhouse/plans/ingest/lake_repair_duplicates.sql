SELECT *,
       year(updated_at)::VARCHAR AS year,
       month(updated_at)::VARCHAR AS month,
       count(*) OVER (PARTITION BY customer_id) - 1 AS rows_removed
FROM lake_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY processed_at DESC) = 1
