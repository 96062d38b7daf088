WITH stored AS (
    SELECT * FROM lake_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY processed_at DESC) = 1
), unchanged AS (
    SELECT * EXCLUDE (processed_at) FROM stored INTERSECT SELECT * FROM source_customers
)
SELECT *, 'unchanged' AS action, false AS is_deleted FROM stored SEMI JOIN unchanged USING (customer_id)
UNION ALL
SELECT *, 'delete', true FROM stored ANTI JOIN source_customers USING (customer_id)
UNION ALL
SELECT *, TIMESTAMP '2025-01-01 02:00:00',
       CASE WHEN customer_id IN (SELECT customer_id FROM stored) THEN 'update' ELSE 'insert' END, false
FROM source_customers ANTI JOIN unchanged USING (customer_id)
