-- uses: dated_lines
WITH days AS (
    SELECT ss_customer_sk, ss_item_sk, sale_date,
           sum(greatest(ss_quantity, 0)) AS bought,
           sum(greatest(-ss_quantity::BIGINT, 0))::BIGINT AS returned_units,
           coalesce(-sum(ss_net_paid) FILTER (ss_quantity < 0), 0)::DECIMAL(38, 2) AS refunded
    FROM dated_lines
    WHERE ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity <> 0
    GROUP BY ALL
)
SELECT * EXCLUDE (bought), sum(bought) OVER so_far::BIGINT AS bought_to_date,
       sum(returned_units) OVER so_far::BIGINT AS returned_to_date
FROM days
WINDOW so_far AS (PARTITION BY ss_customer_sk, ss_item_sk ORDER BY sale_date)
QUALIFY returned_units > 0 AND returned_to_date > bought_to_date
