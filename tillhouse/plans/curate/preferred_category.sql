-- uses: customer_category_spend
SELECT ss_customer_sk, i_category AS preferred_category, category_spend AS preferred_category_spend
FROM customer_category_spend
WHERE cat_rank = 1
