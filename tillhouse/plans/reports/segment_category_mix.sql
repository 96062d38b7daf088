-- uses: enrich_order_lines, rfm_scores
SELECT *,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY rfm_segment), 0) AS segment_share,
       segment_share / nullif(
           sum(revenue) OVER (PARTITION BY i_category)::DOUBLE / nullif(sum(revenue) OVER (), 0), 0) AS mix_index
FROM (
    SELECT rfm_segment, i_category, count(DISTINCT ss_customer_sk) AS buyers, coalesce(sum(ss_net_paid), 0) AS revenue
    FROM enrich_order_lines JOIN rfm_scores USING (ss_customer_sk)
    GROUP BY ALL
)
