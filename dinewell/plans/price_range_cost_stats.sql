-- Per currency and price range: rows, restaurants and the min, lower median
-- and max positive cost for two.
SELECT currency, price_range, count(*) AS listings, count(DISTINCT res_id) AS restaurants,
       min(average_cost_for_two) AS min_cost,
       quantile_disc(average_cost_for_two, 0.5) AS median_cost,
       max(average_cost_for_two) AS max_cost
FROM stored_listings
WHERE average_cost_for_two > 0 AND currency IS NOT NULL AND price_range IS NOT NULL
GROUP BY currency, price_range
