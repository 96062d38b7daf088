SELECT *, (ss_net_paid - ss_quantity * i_wholesale_cost::DECIMAL(24, 2))::DECIMAL(38, 2) AS ss_gross_profit
FROM order_lines LEFT JOIN products ON ss_item_sk = i_item_sk
