-- Per file date and city: restaurants by their last known state, the rated ones and their mean rating.
WITH state AS (
  SELECT res_id, filedate, max(city) AS city, max(aggregate_rating) AS rating,
         lead(filedate) OVER (PARTITION BY res_id ORDER BY filedate) AS replaced_on
  FROM stored_listings
  WHERE res_id IS NOT NULL AND regexp_full_match(filedate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(filedate AS DATE) IS NOT NULL
  GROUP BY res_id, filedate
), dates AS (SELECT DISTINCT filedate FROM state)
SELECT d.filedate, s.city, count(*) AS restaurants, count(*) FILTER (rating > 0 AND NOT isnan(rating)) AS rated,
       avg(rating) FILTER (rating > 0 AND NOT isnan(rating)) AS avg_rating
FROM dates d JOIN state s ON s.filedate <= d.filedate AND (s.replaced_on IS NULL OR d.filedate < s.replaced_on)
GROUP BY d.filedate, s.city
