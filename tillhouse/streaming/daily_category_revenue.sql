-- uses: dated_lines
SELECT sale_date, i_category, count(*) AS line_count, coalesce(sum(ss_quantity), 0)::BIGINT AS units,
       coalesce(sum(ss_net_paid), 0) AS revenue, coalesce(sum(ss_gross_profit), 0) AS gross_profit
FROM dated_lines
GROUP BY ALL
