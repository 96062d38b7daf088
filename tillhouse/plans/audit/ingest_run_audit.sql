WITH compared AS (
    SELECT *, (SELECT max(updated_at) FROM customer_extracts earlier
               WHERE earlier.customer_id = e.customer_id AND earlier.extracted_at < e.extracted_at) AS known
    FROM customer_extracts e
)
SELECT extracted_at, status,
       count(*) AS rows_read,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (known IS NULL) AS new_customers,
       count(DISTINCT customer_id) FILTER (updated_at > known) AS updated_customers,
       count(DISTINCT customer_id) FILTER (updated_at = known) AS reread_customers,
       count(DISTINCT customer_id) FILTER (updated_at < known) AS out_of_order_customers,
       floor(max(epoch_us(extracted_at) - epoch_us(updated_at)) / 1e6)::BIGINT AS max_lag_seconds
FROM compared
LEFT JOIN ingest_runs ON job_name = 'customers_cdc' AND run_id = strftime(extracted_at, '%Y-%m-%d-%H:%M:%S')
GROUP BY ALL
