-- uses: customer_field_changes
SELECT customer_id, updated_at AS changed_at, old_value AS old_segment, new_value AS new_segment,
       CASE 'premium' WHEN new_value THEN 'gained' WHEN old_value THEN 'lost' ELSE 'none' END AS premium_move
FROM customer_field_changes
WHERE field_name = 'customer_segment'
