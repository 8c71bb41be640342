-- City texts that agree once trimmed, inner white space collapsed and lower-cased, with their rows.
WITH per_text AS (
  SELECT city, count(*) AS listings,
         lower(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS city_key
  FROM stored_listings WHERE city IS NOT NULL GROUP BY city
), variants AS (
  SELECT city_key, count(*) AS variants FROM per_text GROUP BY city_key HAVING count(*) >= 2
)
SELECT p.city_key, p.city, p.listings, v.variants FROM per_text p JOIN variants v USING (city_key)
