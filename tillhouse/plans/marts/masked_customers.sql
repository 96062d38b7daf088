-- uses: customer_360_current
WITH banded AS (
    SELECT *, CASE WHEN c_age BETWEEN 0 AND 119 THEN c_age // 10 * 10 END::INTEGER AS band FROM customer_360_current
), by_both AS (
    SELECT *, count(*) OVER (PARTITION BY c_birth_country, band) >= 10 AS shows_country FROM banded
), by_age AS (
    SELECT *, count(*) OVER (PARTITION BY shows_country, band) >= 10 AS shows_age FROM by_both
)
SELECT CASE WHEN shows_country THEN c_birth_country END AS c_birth_country,
       CASE WHEN shows_age THEN band END AS age_band,
       CASE WHEN shows_country THEN 'none' WHEN shows_age THEN 'country' ELSE 'both' END AS masked,
       rfm_segment, preferred_category, total_orders, total_spend
FROM by_age
QUALIFY count(*) OVER (PARTITION BY shows_age) >= 10
