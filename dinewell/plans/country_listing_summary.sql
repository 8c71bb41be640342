-- Per country: name from the dimension's first line with the code, rows, restaurants, rated rows, mean rating and cost.
WITH parsed AS (
  SELECT line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN len(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS p
  FROM country_lines WHERE line_no <> 1 AND line <> ''
), countries AS (
  SELECT line_no, TRY_CAST(trim(p[1]) AS INTEGER) AS country_code, p[2] AS country FROM parsed
)
, names AS (
  SELECT country_code, arg_min(country, line_no) AS country FROM countries WHERE country_code IS NOT NULL GROUP BY country_code
)
SELECT s.country_id, n.country, count(*) AS listings, count(DISTINCT s.res_id) AS restaurants,
       count(*) FILTER (WHERE s.aggregate_rating > 0) AS rated,
       avg(CASE WHEN s.aggregate_rating > 0 THEN s.aggregate_rating END) AS avg_rating,
       avg(CASE WHEN s.average_cost_for_two > 0 THEN s.average_cost_for_two END)::DOUBLE AS avg_cost
FROM stored_listings s LEFT JOIN names n ON s.country_id = n.country_code
GROUP BY s.country_id, n.country
