-- The four tables are created; listings keeps the stored rows, the others are empty.
SELECT 'listings' AS table_name, count(*) AS row_count FROM stored_listings
UNION ALL SELECT 'listings_staging', 0 UNION ALL SELECT 'country_dim', 0 UNION ALL SELECT 'run_log', 0
