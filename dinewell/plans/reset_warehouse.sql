-- After drop with purge and create, every table is empty.
SELECT * FROM (VALUES ('listings', 0::BIGINT), ('listings_staging', 0::BIGINT), ('country_dim', 0::BIGINT), ('run_log', 0::BIGINT)) t(table_name, row_count)
