-- uses: dated_lines
WITH ranked AS (
    SELECT sale_month, ss_item_sk, i_category, coalesce(sum(ss_net_paid), 0) AS revenue,
           rank() OVER (PARTITION BY sale_month, i_category ORDER BY revenue DESC)::INTEGER AS category_rank
    FROM dated_lines
    WHERE ss_item_sk IS NOT NULL
    GROUP BY sale_month, ss_item_sk, i_category
)
SELECT this.*, earlier.category_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
       ON earlier.ss_item_sk = this.ss_item_sk AND earlier.sale_month = this.sale_month - INTERVAL 1 MONTH
WHERE this.category_rank <= 10
