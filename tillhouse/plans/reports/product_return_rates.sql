-- uses: enrich_order_lines
WITH items AS (
    SELECT ss_item_sk, i_category, count(*) AS line_count, count(*) FILTER (ss_quantity < 0) AS return_lines,
           coalesce(-sum(ss_net_paid) FILTER (ss_quantity < 0), 0)::DECIMAL(38, 2) AS refunded
    FROM enrich_order_lines WHERE ss_item_sk IS NOT NULL AND ss_quantity <> 0 GROUP BY ALL
)
SELECT *,
       return_lines >= 5 AND return_lines
           > line_count * category_rate + 3 * sqrt(line_count * category_rate * (1 - category_rate)) AS stands_out
FROM (
    SELECT *, return_lines / line_count AS return_rate,
           sum(return_lines) OVER category / sum(line_count) OVER category AS category_rate
    FROM items WINDOW category AS (PARTITION BY i_category)
)
