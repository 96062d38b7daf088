SELECT 'unknown_customer' AS problem, ss_customer_sk AS key_value, 0::BIGINT AS dimension_rows,
       count(*) AS line_count, coalesce(sum(ss_net_paid), 0) AS revenue
FROM order_lines ANTI JOIN raw_customers ON ss_customer_sk = col0
WHERE ss_customer_sk IS NOT NULL
GROUP BY ss_customer_sk
UNION ALL
SELECT 'unknown_item', ss_item_sk, 0, count(*), coalesce(sum(ss_net_paid), 0)
FROM order_lines ANTI JOIN products ON ss_item_sk = i_item_sk
WHERE ss_item_sk IS NOT NULL
GROUP BY ss_item_sk
UNION ALL
SELECT 'repeated_customer', col0, profiles, count(ss_customer_sk), coalesce(sum(ss_net_paid), 0)
FROM (SELECT col0, count(col0) AS profiles FROM raw_customers GROUP BY col0 HAVING profiles > 1)
LEFT JOIN order_lines ON ss_customer_sk = col0
GROUP BY col0, profiles
