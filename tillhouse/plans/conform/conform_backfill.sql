-- uses: conformed_rows
SELECT * EXCLUDE (raw) FROM conformed_rows
