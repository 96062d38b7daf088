WITH calendar AS (
    SELECT unnest(generate_series(
               min(processed_at::DATE), greatest(max(processed_at::DATE), DATE '2025-01-01'), INTERVAL 1 DAY
           ))::DATE AS load_date
    FROM order_lines
), nights AS (
    SELECT load_date,
           count(processed_at) AS line_count,
           coalesce(sum(ss_net_paid), 0)::DECIMAL(38, 2) AS revenue,
           1 - count(ss_customer_sk) / nullif(count(processed_at), 0) AS anonymous_share
    FROM calendar LEFT JOIN order_lines ON processed_at::DATE = load_date
    GROUP BY load_date
), compared AS (
    SELECT *, (SELECT median(line_count) FROM nights earlier
               WHERE nights.load_date - earlier.load_date IN (7, 14, 21, 28, 35, 42, 49, 56)) AS usual_lines
    FROM nights
)
SELECT *,
       CASE WHEN coalesce(usual_lines, 0) = 0 THEN 'unknown'
            WHEN line_count = 0 THEN 'missing'
            WHEN line_count < usual_lines / 2 THEN 'low'
            WHEN line_count > usual_lines * 2 THEN 'high'
            ELSE 'normal' END AS verdict
FROM compared
