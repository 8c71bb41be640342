-- Listing counts per (country, city), per country and in total.
SELECT CASE grouping(country_id, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country_id, city, count(*) AS listings, count(DISTINCT res_id) AS restaurants
FROM stored_listings
GROUP BY ROLLUP (country_id, city)
