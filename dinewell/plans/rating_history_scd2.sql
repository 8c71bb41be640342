-- Rating versions per restaurant: a new version whenever the daily rating changes.
WITH iso AS (
  SELECT * FROM stored_listings
  WHERE res_id IS NOT NULL AND aggregate_rating IS NOT NULL AND regexp_full_match(filedate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(filedate AS DATE) IS NOT NULL
), daily AS (
  SELECT res_id, filedate, max(aggregate_rating) AS aggregate_rating FROM iso GROUP BY ALL
), texts AS (
  SELECT d.res_id, d.filedate, d.aggregate_rating, min(i.rating_text) AS rating_text
  FROM daily d JOIN iso i ON i.res_id = d.res_id AND i.filedate = d.filedate AND i.aggregate_rating = d.aggregate_rating
  GROUP BY ALL
), starts AS (
  SELECT * FROM (SELECT *, lag(aggregate_rating) OVER (PARTITION BY res_id ORDER BY filedate) AS prev FROM texts)
  WHERE prev IS NULL OR prev <> aggregate_rating
)
SELECT res_id, aggregate_rating, rating_text, filedate AS valid_from,
       lead(filedate) OVER (PARTITION BY res_id ORDER BY filedate) AS valid_to,
       lead(filedate) OVER (PARTITION BY res_id ORDER BY filedate) IS NULL AS is_current
FROM starts
