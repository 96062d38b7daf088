-- uses: customer_360_current
SELECT c_email_address, c_customer_sk, c_full_name, total_spend, preferred_category,
       count(*) OVER (PARTITION BY c_email_address) AS accounts
FROM customer_360_current
WHERE m_score >= 4 AND r_score >= 4 AND c_email_address <> ''
QUALIFY row_number() OVER (PARTITION BY c_email_address ORDER BY total_spend DESC NULLS LAST, c_customer_sk) = 1
