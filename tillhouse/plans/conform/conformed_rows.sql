-- Every raw row conformed, with the row as it came in `raw`.
SELECT col0 AS c_customer_sk, col1 AS c_customer_id, col2 AS c_current_cdemo_sk, col3 AS c_current_hdemo_sk,
       col4 AS c_current_addr_sk, col5 AS c_first_shipto_date_sk, col6 AS c_first_sales_date_sk,
       col7 AS c_salutation, col8 AS c_first_name, col9 AS c_last_name, col10 AS c_preferred_cust_flag,
       col11 AS c_birth_day, col12 AS c_birth_month, col13 AS c_birth_year,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(col14), ' ')], ' ')
           AS c_birth_country,
       lower(trim(col16, ' ')) AS c_email_address,
       col17 AS c_last_review_date_sk,
       col8 || ' ' || col9 AS c_full_name,
       CASE WHEN regexp_full_match(col13, '\d{4}') AND col13 <> '0000'
                 AND regexp_full_match(col12, '\d\d?') AND regexp_full_match(col11, '\d\d?')
            THEN try_cast(col13 || '-' || col12 || '-' || col11 AS DATE) END AS c_birth_date,
       floor((DATE '2025-01-01' - c_birth_date) / 365)::BIGINT AS c_age,
       coalesce(c_email_address, '') = '' AS has_missing_email,
       TIMESTAMP '2025-01-01 02:00:00' AS processed_at,
       nullif(raw.year, '') AS year,
       nullif(raw.month, '') AS month,
       raw
FROM raw_customers raw
