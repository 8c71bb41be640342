-- One typed row per listing element of every valid landed line.
WITH valid AS (
  SELECT source_file, line_no, landed_at, body::JSON AS j
  FROM search_pages
  WHERE json_valid(body) AND json_type(body::JSON) IN ('OBJECT', 'ARRAY')
    AND (json_type(body::JSON) = 'OBJECT'
         OR list_bool_and(list_transform(json_extract(body::JSON, '$[*]'), lambda x: json_type(x) = 'OBJECT')) IS NOT FALSE)
), pages AS (
  SELECT source_file, line_no, landed_at,
         unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END) AS p
  FROM valid
), elements AS (
  SELECT source_file, line_no, landed_at, unnest(json_extract(p, '$.restaurants[*]')) AS e
  FROM pages WHERE json_type(p, '$.restaurants') = 'ARRAY'
), flat AS (
  SELECT source_file, line_no, landed_at,
    TRY_CAST(json_extract_string(e, '$.restaurant.R.res_id') AS BIGINT) AS res_id,
    json_extract_string(e, '$.restaurant.name') AS name,
    TRY_CAST(json_extract_string(e, '$.restaurant.location.country_id') AS INTEGER) AS country_id,
    json_extract_string(e, '$.restaurant.location.city') AS city,
    json_extract_string(e, '$.restaurant.location.address') AS address,
    json_extract_string(e, '$.restaurant.location.locality') AS locality,
    json_extract_string(e, '$.restaurant.location.locality_verbose') AS locality_verbose,
    json_extract_string(e, '$.restaurant.location.longitude') AS longitude,
    json_extract_string(e, '$.restaurant.location.latitude') AS latitude,
    json_extract_string(e, '$.restaurant.cuisines') AS cuisines,
    TRY_CAST(json_extract_string(e, '$.restaurant.average_cost_for_two') AS INTEGER) AS average_cost_for_two,
    json_extract_string(e, '$.restaurant.currency') AS currency,
    TRY_CAST(json_extract_string(e, '$.restaurant.has_table_booking') AS INTEGER) AS has_table_booking,
    TRY_CAST(json_extract_string(e, '$.restaurant.has_online_delivery') AS INTEGER) AS has_online_delivery,
    TRY_CAST(json_extract_string(e, '$.restaurant.is_delivering_now') AS INTEGER) AS is_delivering_now,
    TRY_CAST(json_extract_string(e, '$.restaurant.switch_to_order_menu') AS INTEGER) AS switch_to_order_menu,
    TRY_CAST(json_extract_string(e, '$.restaurant.price_range') AS INTEGER) AS price_range,
    TRY_CAST(json_extract_string(e, '$.restaurant.user_rating.aggregate_rating') AS DOUBLE) AS aggregate_rating,
    json_extract_string(e, '$.restaurant.user_rating.rating_text') AS rating_text,
    TRY_CAST(json_extract_string(e, '$.restaurant.user_rating.votes') AS BIGINT) AS votes
  FROM elements
)
SELECT source_file, line_no, res_id, name, country_id, city, address, locality, locality_verbose, longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery, is_delivering_now, switch_to_order_menu, price_range, aggregate_rating, rating_text, votes FROM flat
