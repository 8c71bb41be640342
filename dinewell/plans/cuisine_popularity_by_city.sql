-- Restaurants per city serving each cuisine.
WITH items AS (
  SELECT city, res_id, unnest(list_filter(list_transform(string_split(cuisines, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> '')) AS cuisine FROM stored_listings WHERE city IS NOT NULL AND res_id IS NOT NULL
)
SELECT city, cuisine, count(DISTINCT res_id) AS restaurants FROM items GROUP BY ALL
