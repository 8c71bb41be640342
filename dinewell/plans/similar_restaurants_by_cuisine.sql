-- For each restaurant, the five most similar others in its city by Jaccard overlap of cuisine sets.
WITH iso AS (
  SELECT * FROM stored_listings
  WHERE res_id IS NOT NULL AND regexp_full_match(filedate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(filedate AS DATE) IS NOT NULL
), last_rows AS (
  SELECT * FROM (SELECT *, max(filedate) OVER (PARTITION BY res_id) AS last_date FROM iso) WHERE filedate = last_date
), profile AS (
  SELECT res_id, max(name) AS name, max(city) AS city, max(longitude) AS longitude, max(latitude) AS latitude,
         max(cuisines) AS cuisines
  FROM last_rows GROUP BY res_id
)
, sets AS (
  SELECT res_id, city, list_distinct(list_filter(list_transform(string_split(cuisines, ','),
           lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> '')) AS s
  FROM profile WHERE city IS NOT NULL
), pairs AS (
  SELECT a.res_id, b.res_id AS other_res_id,
         len(list_intersect(a.s, b.s)) / (len(a.s) + len(b.s) - len(list_intersect(a.s, b.s))) AS similarity
  FROM sets a JOIN sets b ON a.city = b.city AND a.res_id <> b.res_id
  WHERE len(a.s) > 0 AND len(b.s) > 0
)
SELECT * FROM (
  SELECT res_id, row_number() OVER (PARTITION BY res_id ORDER BY similarity DESC, other_res_id)::INTEGER AS rank, other_res_id, similarity
  FROM pairs WHERE similarity > 0
) WHERE rank <= 5
