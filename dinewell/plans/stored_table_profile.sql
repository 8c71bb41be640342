-- Per partition and listing column: rows in the partition and NULLs in the column.
WITH per_part AS (
  SELECT filedate, count(*) AS rows,
         count(*) - count(res_id) AS res_id, count(*) - count(name) AS name,
         count(*) - count(country_id) AS country_id, count(*) - count(city) AS city,
         count(*) - count(address) AS address, count(*) - count(locality) AS locality,
         count(*) - count(locality_verbose) AS locality_verbose, count(*) - count(longitude) AS longitude,
         count(*) - count(latitude) AS latitude, count(*) - count(cuisines) AS cuisines,
         count(*) - count(average_cost_for_two) AS average_cost_for_two, count(*) - count(currency) AS currency,
         count(*) - count(has_table_booking) AS has_table_booking,
         count(*) - count(has_online_delivery) AS has_online_delivery,
         count(*) - count(is_delivering_now) AS is_delivering_now,
         count(*) - count(switch_to_order_menu) AS switch_to_order_menu,
         count(*) - count(price_range) AS price_range, count(*) - count(aggregate_rating) AS aggregate_rating,
         count(*) - count(rating_text) AS rating_text, count(*) - count(votes) AS votes
  FROM stored_listings
  GROUP BY filedate
)
SELECT filedate, column_name, rows, nulls
FROM per_part
UNPIVOT (nulls FOR column_name IN (res_id, name, country_id, city, address, locality, locality_verbose,
         longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking,
         has_online_delivery, is_delivering_now, switch_to_order_menu, price_range, aggregate_rating,
         rating_text, votes))
