-- uses: customer_versions
SELECT customer_id,
       updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to,
       (row_number() OVER in_order)::INTEGER AS period_no,
       valid_to IS NULL AS is_current,
       email, phone, country, customer_segment
FROM (
    SELECT *, [email, phone, country, customer_segment] AS tracked
    FROM customer_versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY updated_at)
