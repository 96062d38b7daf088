-- uses: conformed_rows
SELECT * EXCLUDE (raw)
FROM conformed_rows
WHERE c_customer_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY c_customer_sk
    ORDER BY try_cast(regexp_extract(year, '^-?\d+$') AS BIGINT) DESC NULLS LAST,
             try_cast(regexp_extract(month, '^-?\d+$') AS BIGINT) DESC NULLS LAST,
             raw.col1 DESC, raw.col2 DESC, raw.col3 DESC, raw.col4 DESC, raw.col5 DESC, raw.col6 DESC,
             raw.col7 DESC, raw.col8 DESC, raw.col9 DESC, raw.col10 DESC, raw.col11 DESC, raw.col12 DESC,
             raw.col13 DESC, raw.col14 DESC, raw.col15 DESC, raw.col16 DESC, raw.col17 DESC)
