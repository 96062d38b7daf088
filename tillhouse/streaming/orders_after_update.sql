-- uses: dated_lines
SELECT DISTINCT customer_id, updated_at, ss_ticket_number, sale_date,
                (sale_date - updated_at::DATE)::INTEGER AS days_after
FROM customer_extracts JOIN dated_lines ON ss_customer_sk = customer_id
WHERE ss_ticket_number IS NOT NULL AND ss_net_paid >= 100 AND days_after BETWEEN 0 AND 3
