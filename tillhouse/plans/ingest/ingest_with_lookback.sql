WITH batch AS (
    SELECT *, TIMESTAMP '2025-01-01 02:00:00' AS processed_at
    FROM source_customers
    WHERE updated_at > (
        SELECT coalesce(max(updated_at) - INTERVAL 48 HOUR, TIMESTAMP '1900-01-01') FROM lake_customers)
)
SELECT * EXCLUDE (processed_at),
       first_name || ' ' || last_name AS full_name,
       customer_segment IS NOT DISTINCT FROM 'premium' AS is_premium,
       processed_at,
       year(updated_at)::VARCHAR AS year,
       month(updated_at)::VARCHAR AS month
FROM (SELECT * FROM batch UNION ALL SELECT * FROM lake_customers ANTI JOIN batch USING (customer_id))
