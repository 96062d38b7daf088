WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY year, month, column_name, value) AS times
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^col')))
)
SELECT year, month, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value))::INTEGER AS min_length,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY times DESC, value) AS top_value,
       nullif(max(times), 0) AS top_count
FROM cells
GROUP BY ALL
