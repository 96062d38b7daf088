-- uses: changed_customers
SELECT *,
       if(customer_id IN (SELECT customer_id FROM lake_customers), 'update', 'insert') AS change_type,
       first_name || ' ' || last_name AS full_name,
       customer_segment IS NOT DISTINCT FROM 'premium' AS is_premium,
       year(updated_at)::VARCHAR AS year,
       month(updated_at)::VARCHAR AS month
FROM changed_customers
ORDER BY updated_at, customer_id
