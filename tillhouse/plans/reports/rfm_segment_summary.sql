-- uses: rfm_scores
SELECT rfm_segment,
       count(*) AS customers,
       customers / sum(customers) OVER () AS customer_share,
       coalesce(sum(total_orders), 0)::BIGINT AS segment_orders,
       coalesce(sum(total_spend), 0) AS segment_spend,
       segment_spend::DOUBLE / nullif(sum(segment_spend) OVER (), 0) AS spend_share,
       avg(rfm_score) AS avg_rfm_score
FROM (SELECT DISTINCT col0 FROM raw_customers WHERE col0 IS NOT NULL)
LEFT JOIN rfm_scores ON col0 = ss_customer_sk
GROUP BY rfm_segment
