-- Per rating text: rows with a numeric rating and that rating's range and mean.
SELECT rating_text, count(*) AS listings, min(aggregate_rating) AS min_rating,
       max(aggregate_rating) AS max_rating, avg(aggregate_rating) AS avg_rating
FROM stored_listings
WHERE aggregate_rating IS NOT NULL
GROUP BY rating_text
