SELECT year, month,
       count(*) AS raw_count,
       count(col0) AS processed_count,
       raw_count - processed_count AS rejected_count,
       100 * processed_count >= 95 * raw_count AS retention_ok,
       processed_count > 0 AS non_empty_ok,
       retention_ok AND non_empty_ok AS published
FROM raw_customers
GROUP BY year, month
