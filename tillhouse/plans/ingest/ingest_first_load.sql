SELECT *,
       first_name || ' ' || last_name AS full_name,
       customer_segment IS NOT DISTINCT FROM 'premium' AS is_premium,
       TIMESTAMP '2025-01-01 02:00:00' AS processed_at,
       year(updated_at)::VARCHAR AS year,
       month(updated_at)::VARCHAR AS month
FROM source_customers
WHERE updated_at > TIMESTAMP '1900-01-01'
