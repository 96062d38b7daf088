-- uses: conform_backfill
SELECT * FROM conform_backfill WHERE year = '2024' AND month = '1'
