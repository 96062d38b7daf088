-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS tickets FROM basket_items)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_tickets, a.tickets AS tickets_a, b.tickets AS tickets_b,
       pair_tickets / tickets_a AS confidence_a_to_b,
       pair_tickets / tickets_b AS confidence_b_to_a,
       pair_tickets * (SELECT count(DISTINCT ticket) FROM basket_items) / (tickets_a * tickets_b) AS lift
FROM counted a JOIN counted b ON a.ticket = b.ticket AND a.item < b.item
GROUP BY item_a, item_b, tickets_a, tickets_b
HAVING pair_tickets >= 5
