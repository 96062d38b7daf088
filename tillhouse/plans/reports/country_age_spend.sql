-- uses: newest_profiles, customer_order_stats
SELECT ['country_age', 'country', 'age', 'total'][grouping(c_birth_country, age_band) + 1] AS group_level,
       c_birth_country, age_band,
       count(*) AS customers, count(ss_customer_sk) AS buyers, coalesce(sum(total_spend), 0) AS total_spend
FROM (SELECT *, CASE WHEN c_age BETWEEN 0 AND 119 THEN c_age // 10 * 10 END::INTEGER AS age_band FROM newest_profiles)
LEFT JOIN customer_order_stats ON c_customer_sk = ss_customer_sk
GROUP BY CUBE (c_birth_country, age_band)
HAVING customers > 0
