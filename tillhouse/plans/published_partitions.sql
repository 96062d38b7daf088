-- uses: ingest_customers, conform_backfill, curate_customer_360, curate_product_metrics
SELECT dataset, partition_value, count(*) AS row_count, count(DISTINCT key) AS distinct_keys
FROM (
    SELECT 'ingested_customers', year || '/' || month, customer_id FROM ingest_customers
    UNION ALL SELECT 'processed_customers', year || '/' || month, c_customer_sk FROM conform_backfill
    UNION ALL SELECT 'customer_360', rfm_segment, c_customer_sk FROM curate_customer_360
    UNION ALL SELECT 'product_metrics', i_category, ss_item_sk FROM curate_product_metrics
) published (dataset, partition_value, key)
GROUP BY ALL
