-- Restaurants linked by equal normalised name and city within 50 m, grouped into connected components.
WITH RECURSIVE iso AS (
  SELECT * FROM stored_listings
  WHERE res_id IS NOT NULL AND regexp_full_match(filedate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(filedate AS DATE) IS NOT NULL
), last_rows AS (
  SELECT * FROM (SELECT *, max(filedate) OVER (PARTITION BY res_id) AS last_date FROM iso) WHERE filedate = last_date
), profile AS (
  SELECT res_id, max(name) AS name, max(city) AS city, max(longitude) AS longitude, max(latitude) AS latitude,
         max(cuisines) AS cuisines
  FROM last_rows GROUP BY res_id
)
, located AS (
  SELECT res_id, city, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM profile
), valid AS (
  SELECT * FROM located
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
    AND city IS NOT NULL AND name_key IS NOT NULL AND name_key <> ''
), links AS (
  SELECT a.res_id AS a, b.res_id AS b FROM valid a JOIN valid b
    ON a.city = b.city AND a.name_key = b.name_key AND a.res_id <> b.res_id
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50
), reach(v, c) AS (
  SELECT a, a FROM links
  UNION
  SELECT l.b, r.c FROM reach r JOIN links l ON l.a = r.v
), clusters AS (
  SELECT v AS res_id, min(c) AS cluster_id FROM reach GROUP BY v
)
SELECT res_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM clusters
