-- uses: newest_profiles, buyer_figures
SELECT c_customer_sk, c_customer_id, c_full_name, c_email_address, c_birth_country, c_age, c_birth_date,
       c_preferred_cust_flag, buyer_figures.* EXCLUDE (ss_customer_sk), TIMESTAMP '2025-01-01 02:00:00' AS curated_at
FROM newest_profiles LEFT JOIN buyer_figures ON c_customer_sk = ss_customer_sk
QUALIFY row_number() OVER (PARTITION BY c_customer_sk ORDER BY preferred_category NULLS LAST) = 1
