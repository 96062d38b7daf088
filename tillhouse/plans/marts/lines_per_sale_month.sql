-- uses: lines_with_sale_date
SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS row_count,
       count(DISTINCT processed_at::DATE) AS load_days, coalesce(sum(ss_net_paid), 0) AS revenue
FROM lines_with_sale_date
GROUP BY ALL
