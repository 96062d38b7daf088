-- uses: dated_lines
SELECT cells.i_category, cells.sale_date, coalesce(sum(ss_quantity), 0)::BIGINT AS actual_units
FROM (
    SELECT i_category, DATE '2024-10-03' + unnest(range(28))::INTEGER AS sale_date
    FROM (SELECT DISTINCT i_category FROM dated_lines WHERE sale_date < '2024-10-03')
) cells
LEFT JOIN dated_lines l ON cells.i_category IS NOT DISTINCT FROM l.i_category AND cells.sale_date = l.sale_date
GROUP BY ALL
