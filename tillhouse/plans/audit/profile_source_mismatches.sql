-- uses: newest_profiles
SELECT customer_id, field.*, updated_at, year, month
FROM source_customers JOIN newest_profiles ON customer_id = c_customer_sk,
     LATERAL (VALUES ('first_name', first_name, c_first_name),
                     ('last_name', last_name, c_last_name),
                     ('email', email, c_email_address)) field(field_name, source_value, profile_value)
WHERE nullif(lower(trim(source_value, ' ')), '') <> nullif(lower(trim(profile_value, ' ')), '')
