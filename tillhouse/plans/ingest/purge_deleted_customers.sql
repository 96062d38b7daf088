SELECT customer_id,
       (SELECT count(*) FROM lake_customers l WHERE l.customer_id = deleted.customer_id) AS lake_rows,
       (SELECT count(*) FROM customer_extracts e WHERE e.customer_id = deleted.customer_id) AS extract_rows,
       (SELECT count(*) FROM raw_customers WHERE col0 = customer_id) AS raw_rows,
       (SELECT count(*) FROM order_lines WHERE ss_customer_sk = customer_id) AS lines_anonymised
FROM (
    (SELECT customer_id FROM lake_customers UNION SELECT customer_id FROM customer_extracts)
    EXCEPT SELECT customer_id FROM source_customers
) deleted
