WITH valid AS MATERIALIZED (
    SELECT *, [nullif(field, '') FOR field IN string_split(line, '|')] AS f
    FROM customer_file_lines
    WHERE len(f) = 18 AND list_bool_and([
        number IS NULL OR (regexp_full_match(number, '-?\d+') AND try_cast(number AS BIGINT) IS NOT NULL)
        FOR number IN list_select(f, [1, 3, 4, 5, 6, 7, 18])])
)
SELECT line_id, f[1]::BIGINT AS col0, f[2] AS col1, f[3]::BIGINT AS col2, f[4]::BIGINT AS col3,
       f[5]::BIGINT AS col4, f[6]::BIGINT AS col5, f[7]::BIGINT AS col6, f[8] AS col7, f[9] AS col8,
       f[10] AS col9, f[11] AS col10, f[12] AS col11, f[13] AS col12, f[14] AS col13, f[15] AS col14,
       f[16] AS col15, f[17] AS col16, f[18]::BIGINT AS col17, nullif(year, '') AS year, nullif(month, '') AS month
FROM valid
