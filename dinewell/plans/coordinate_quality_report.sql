-- Per city: rows with valid, zero, missing and out-of-range coordinates.
WITH c AS (
  SELECT city,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM stored_listings
), k AS (
  SELECT city, CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing' WHEN lat = 0 AND lon = 0 THEN 'zero'
                    WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'out_of_range' ELSE 'valid' END AS k
  FROM c
)
SELECT city, count(*) AS listings, count(*) FILTER (WHERE k = 'valid') AS valid, count(*) FILTER (WHERE k = 'zero') AS zero,
       count(*) FILTER (WHERE k = 'missing') AS missing, count(*) FILTER (WHERE k = 'out_of_range') AS out_of_range
FROM k GROUP BY city
