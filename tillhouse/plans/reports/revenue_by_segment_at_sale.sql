-- uses: dated_lines, customer_versions
SELECT sale_month, customer_id IS NOT NULL AS has_version, customer_segment,
       count(*) AS line_count, count(DISTINCT ss_customer_sk) AS buyers, coalesce(sum(ss_net_paid), 0) AS revenue
FROM dated_lines
ASOF LEFT JOIN customer_versions ON ss_customer_sk = customer_id AND (sale_date + 1)::TIMESTAMP > updated_at
GROUP BY ALL
