-- uses: control_watermarks
SELECT *
FROM source_customers
WHERE updated_at > coalesce(
    (SELECT watermark FROM control_watermarks WHERE job_name = 'customers_cdc'), TIMESTAMP '1900-01-01')
