-- uses: dated_lines
SELECT *,
       coalesce(sum(late_revenue) OVER (PARTITION BY sale_date ORDER BY load_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS revenue_before,
       revenue_before + late_revenue AS revenue_after
FROM (
    SELECT sale_date, processed_at::DATE AS load_date, (load_date - sale_date - 1)::INTEGER AS days_late,
           count(*) AS late_lines, coalesce(sum(ss_net_paid), 0) AS late_revenue
    FROM dated_lines
    GROUP BY sale_date, load_date
)
QUALIFY days_late >= 1
