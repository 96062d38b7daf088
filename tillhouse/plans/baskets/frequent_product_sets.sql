-- uses: basket_items
WITH RECURSIVE items AS (
    SELECT *, (SELECT count(DISTINCT ticket) FROM basket_items) AS baskets FROM basket_items
), occurrences AS (
    SELECT ticket, baskets, [item] AS members FROM items
    QUALIFY count(*) OVER (PARTITION BY item) >= greatest(5, baskets / 2000)
    UNION ALL
    SELECT o.ticket, o.baskets, list_append(members, item)
    FROM occurrences o JOIN items ON items.ticket = o.ticket AND item > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, item) >= greatest(5, o.baskets / 2000)
)
SELECT array_to_string(members, ',') AS item_set, len(members)::INTEGER AS set_size,
       count(*) AS tickets, count(*) / baskets AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members, baskets
