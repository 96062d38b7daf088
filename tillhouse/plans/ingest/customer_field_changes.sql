-- uses: customer_versions
SELECT customer_id, updated_at, field_name,
       lag(new_value) OVER in_order AS old_value,
       new_value,
       lag(updated_at) OVER in_order AS previous_updated_at
FROM customer_versions
UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (first_name, last_name, email, phone, country, customer_segment))
WINDOW in_order AS (PARTITION BY customer_id, field_name ORDER BY updated_at)
QUALIFY previous_updated_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
