SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item
FROM order_lines
WHERE ticket IS NOT NULL AND item IS NOT NULL
