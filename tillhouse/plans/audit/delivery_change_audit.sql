WITH delivered AS (
    SELECT col0,
           CASE WHEN regexp_full_match(year, '\d{4}') AND year <> '0000' AND regexp_full_match(month, '\d\d?')
                THEN try_cast(year || '-' || month || '-1' AS DATE) END AS delivery_month,
           struct_pack(*COLUMNS('^col')) AS fields
    FROM raw_customers
), marked AS (
    SELECT *, rank() OVER (PARTITION BY col0 ORDER BY delivery_month NULLS FIRST) = 1 AS is_new,
           rank() OVER (PARTITION BY fields ORDER BY delivery_month NULLS FIRST) = 1 AS is_unseen
    FROM delivered
), customers AS (
    SELECT delivery_month, col0, is_new, count(*) AS rows, count(DISTINCT fields) AS variants,
           bool_or(is_unseen) AS has_news
    FROM marked
    GROUP BY ALL
)
SELECT delivery_month, sum(rows)::BIGINT AS row_count,
       coalesce(sum(rows) FILTER (col0 IS NULL), 0)::BIGINT AS keyless_rows,
       count(col0) AS customers,
       count(col0) FILTER (is_new) AS new_customers,
       count(col0) FILTER (has_news AND NOT is_new) AS changed_customers,
       count(col0) FILTER (NOT has_news) AS resent_customers,
       count(col0) FILTER (variants > 1) AS conflicting_customers
FROM customers
GROUP BY delivery_month
