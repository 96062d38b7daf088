WITH RECURSIVE contacts AS (
    SELECT customer_id, kind, value
    FROM (SELECT customer_id, lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone
          FROM source_customers)
    UNPIVOT (value FOR kind IN (email, phone))
    WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 10
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM source_customers
    UNION
    SELECT reachable.customer_id, other.customer_id
    FROM reachable JOIN contacts own ON own.customer_id = reached JOIN contacts other USING (kind, value)
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id
