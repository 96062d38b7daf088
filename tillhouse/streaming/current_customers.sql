SELECT *,
       first_name || ' ' || last_name AS full_name,
       customer_segment IS NOT DISTINCT FROM 'premium' AS is_premium,
       year(updated_at)::VARCHAR AS year,
       month(updated_at)::VARCHAR AS month
FROM customer_extracts
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC) = 1
