-- Per country and city: rows, distinct restaurants, mean positive rating,
-- and the shares of rows offering online delivery and table booking.
SELECT country_id, city,
       count(*) AS listings,
       count(DISTINCT res_id) AS restaurants,
       avg(CASE WHEN aggregate_rating > 0 THEN aggregate_rating END) AS avg_rating,
       avg(CASE WHEN has_online_delivery = 1 THEN 1.0 ELSE 0.0 END) AS online_share,
       avg(CASE WHEN has_table_booking = 1 THEN 1.0 ELSE 0.0 END) AS booking_share
FROM stored_listings
GROUP BY country_id, city
