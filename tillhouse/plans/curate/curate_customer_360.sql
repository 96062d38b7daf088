-- uses: conform_backfill, buyer_figures
SELECT c_customer_sk, c_customer_id, c_full_name, c_email_address, c_birth_country, c_age, c_birth_date,
       c_preferred_cust_flag, buyer_figures.* EXCLUDE (ss_customer_sk), TIMESTAMP '2025-01-01 02:00:00' AS curated_at
FROM conform_backfill LEFT JOIN buyer_figures ON c_customer_sk = ss_customer_sk
