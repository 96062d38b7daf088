SELECT *
FROM customer_extracts
QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY extracted_at DESC) = 1
