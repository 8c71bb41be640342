-- Stored rows outside the loaded dates plus every parsed extract row dated by its file name.
WITH split AS (
  SELECT extract_file, line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM extract_lines
), fields AS (
  SELECT extract_file, line_no, line, f, list_transform(f, lambda x: CASE WHEN x = '\N' THEN NULL ELSE x END) AS v FROM split
), parsed AS (
  SELECT extract_file, line_no,
    TRY_CAST(v[1] AS BIGINT) AS res_id, v[2] AS name, TRY_CAST(v[3] AS INTEGER) AS country_id, v[4] AS city,
    v[5] AS address, v[6] AS locality, v[7] AS locality_verbose, v[8] AS longitude, v[9] AS latitude,
    v[10] AS cuisines, TRY_CAST(v[11] AS INTEGER) AS average_cost_for_two, v[12] AS currency,
    TRY_CAST(v[13] AS INTEGER) AS has_table_booking, TRY_CAST(v[14] AS INTEGER) AS has_online_delivery,
    TRY_CAST(v[15] AS INTEGER) AS is_delivering_now, TRY_CAST(v[16] AS INTEGER) AS switch_to_order_menu,
    TRY_CAST(v[17] AS INTEGER) AS price_range, TRY_CAST(v[18] AS DOUBLE) AS aggregate_rating, v[19] AS rating_text,
    TRY_CAST(v[20] AS BIGINT) AS votes
  FROM fields
)
, loaded AS (SELECT *, regexp_extract(extract_file, '.*(\d{4}-\d{2}-\d{2})', 1) AS filedate FROM parsed)
SELECT res_id, name, country_id, city, address, locality, locality_verbose, longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery, is_delivering_now, switch_to_order_menu, price_range, aggregate_rating, rating_text, votes, filedate FROM loaded
UNION ALL
SELECT res_id, name, country_id, city, address, locality, locality_verbose, longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery, is_delivering_now, switch_to_order_menu, price_range, aggregate_rating, rating_text, votes, filedate FROM stored_listings WHERE filedate NOT IN (SELECT filedate FROM loaded)
