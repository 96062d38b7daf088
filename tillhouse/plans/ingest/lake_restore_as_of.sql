SELECT * EXCLUDE (extracted_at),
       first_name || ' ' || last_name AS full_name,
       customer_segment IS NOT DISTINCT FROM 'premium' AS is_premium,
       extracted_at AS processed_at,
       year(updated_at)::VARCHAR AS year,
       month(updated_at)::VARCHAR AS month
FROM customer_extracts
WHERE extracted_at <= TIMESTAMP '2024-07-01'
  AND strftime(extracted_at, '%Y-%m-%d-%H:%M:%S') IN (
      SELECT run_id FROM ingest_runs WHERE job_name = 'customers_cdc' AND status = 'SUCCESS')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
