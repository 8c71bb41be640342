-- Per city, the five restaurants whose votes grew most between first and last ISO file dates.
WITH iso AS (
  SELECT * FROM stored_listings
  WHERE res_id IS NOT NULL AND votes IS NOT NULL AND regexp_full_match(filedate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(filedate AS DATE) IS NOT NULL
), per AS (
  SELECT res_id, min(filedate) AS first_filedate, max(filedate) AS last_filedate, count(DISTINCT filedate) AS dates FROM iso GROUP BY res_id
), g AS (
  SELECT p.res_id, p.first_filedate, p.last_filedate,
         (SELECT max(votes) FROM iso i WHERE i.res_id = p.res_id AND i.filedate = p.last_filedate)
         - (SELECT max(votes) FROM iso i WHERE i.res_id = p.res_id AND i.filedate = p.first_filedate) AS growth,
         (SELECT max(city) FROM iso i WHERE i.res_id = p.res_id AND i.filedate = p.last_filedate) AS city
  FROM per p WHERE dates >= 2
)
SELECT * FROM (
  SELECT city, row_number() OVER (PARTITION BY city ORDER BY growth DESC, res_id)::INTEGER AS rank, res_id, first_filedate, last_filedate, growth
  FROM g WHERE city IS NOT NULL
) WHERE rank <= 5
