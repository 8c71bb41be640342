-- Per file and numeric leaf: listing elements where it is a JSON number, a string, or missing.
WITH valid AS (
  SELECT source_file, body::JSON AS j FROM search_pages
  WHERE json_valid(body) AND json_type(body::JSON) IN ('OBJECT', 'ARRAY')
    AND (json_type(body::JSON) = 'OBJECT'
         OR list_bool_and(list_transform(json_extract(body::JSON, '$[*]'), lambda x: json_type(x) = 'OBJECT')) IS NOT FALSE)
), pages AS (
  SELECT source_file, unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END) AS p FROM valid
), elements AS (
  SELECT source_file, unnest(json_extract(p, '$.restaurants[*]')) AS e FROM pages WHERE json_type(p, '$.restaurants') = 'ARRAY'
), leaves AS (
  SELECT source_file, unnest(['res_id', 'country_id', 'average_cost_for_two', 'aggregate_rating', 'votes']) AS leaf,
         unnest([json_type(e, '$.restaurant.R.res_id'), json_type(e, '$.restaurant.location.country_id'),
                 json_type(e, '$.restaurant.average_cost_for_two'), json_type(e, '$.restaurant.user_rating.aggregate_rating'),
                 json_type(e, '$.restaurant.user_rating.votes')]) AS t
  FROM elements
)
SELECT source_file, leaf,
       count(*) FILTER (WHERE t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS as_number,
       count(*) FILTER (WHERE t = 'VARCHAR') AS as_string,
       count(*) FILTER (WHERE t IS NULL OR t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR')) AS missing
FROM leaves GROUP BY ALL
