-- uses: changed_customers
SELECT * EXCLUDE (processed_at),
       first_name || ' ' || last_name AS full_name,
       customer_segment IS NOT DISTINCT FROM 'premium' AS is_premium,
       processed_at,
       year(updated_at)::VARCHAR AS year,
       month(updated_at)::VARCHAR AS month
FROM (
    SELECT *, TIMESTAMP '2025-01-01 02:00:00' AS processed_at FROM changed_customers
    UNION ALL
    SELECT * FROM lake_customers ANTI JOIN changed_customers USING (customer_id)
)
