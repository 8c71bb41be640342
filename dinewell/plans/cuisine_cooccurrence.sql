-- Restaurants whose current cuisine set holds each pair of cuisines.
WITH iso AS (
  SELECT * FROM stored_listings
  WHERE res_id IS NOT NULL AND regexp_full_match(filedate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(filedate AS DATE) IS NOT NULL
), last_rows AS (
  SELECT * FROM (SELECT *, max(filedate) OVER (PARTITION BY res_id) AS last_date FROM iso) WHERE filedate = last_date
), profile AS (
  SELECT res_id, max(name) AS name, max(country_id) AS country_id, max(city) AS city, max(longitude) AS longitude,
         max(latitude) AS latitude, max(cuisines) AS cuisines, max(average_cost_for_two) AS average_cost_for_two,
         max(currency) AS currency, max(price_range) AS price_range, max(aggregate_rating) AS aggregate_rating,
         max(votes) AS votes
  FROM last_rows GROUP BY res_id
), located AS (
  SELECT *,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM profile
), valid AS (
  SELECT * FROM located
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
)
, sets AS (SELECT res_id, list_distinct(list_filter(list_transform(string_split(cuisines, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> '')) AS s FROM profile),
items AS (SELECT res_id, unnest(s) AS c FROM sets)
SELECT a.c AS cuisine_a, b.c AS cuisine_b, count(*) AS restaurants
FROM items a JOIN items b ON a.res_id = b.res_id AND a.c < b.c GROUP BY ALL
