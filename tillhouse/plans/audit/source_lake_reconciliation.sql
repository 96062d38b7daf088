WITH stored AS (
    SELECT * EXCLUDE (processed_at) FROM lake_customers
), sides AS (
    SELECT 'source' AS side, * FROM source_customers
    UNION ALL SELECT 'lake', * FROM stored
    UNION ALL SELECT 'both', * FROM (SELECT * FROM source_customers INTERSECT SELECT * FROM stored)
)
SELECT year(updated_at)::VARCHAR AS year,
       month(updated_at)::VARCHAR AS month,
       count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'lake') AS lake_rows,
       count(*) FILTER (side = 'both') AS matching_rows,
       source_rows - matching_rows AS only_in_source,
       lake_rows - matching_rows AS only_in_lake,
       coalesce(sum(lifetime_value) FILTER (side = 'source'), 0)
           - coalesce(sum(lifetime_value) FILTER (side = 'lake'), 0) AS value_difference,
       only_in_source = 0 AND only_in_lake = 0 AS in_sync
FROM sides
GROUP BY 1, 2
