SELECT DISTINCT * EXCLUDE (processed_at) FROM order_lines
