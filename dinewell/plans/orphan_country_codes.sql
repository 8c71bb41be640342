-- Listing country codes absent from the country dimension.
WITH parsed AS (
  SELECT line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN len(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS p
  FROM country_lines WHERE line_no <> 1 AND line <> ''
), countries AS (
  SELECT line_no, TRY_CAST(trim(p[1]) AS INTEGER) AS country_code, p[2] AS country FROM parsed
)
SELECT country_id, count(*) AS listings, count(DISTINCT res_id) AS restaurants
FROM stored_listings
WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_code FROM countries WHERE country_code IS NOT NULL)
GROUP BY country_id
