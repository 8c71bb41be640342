-- One row per page of every valid landed line: listing count and smallest readable id.
WITH valid AS (
  SELECT source_file, line_no, landed_at, body::JSON AS j
  FROM search_pages
  WHERE json_valid(body) AND json_type(body::JSON) IN ('OBJECT', 'ARRAY')
    AND (json_type(body::JSON) = 'OBJECT'
         OR list_bool_and(list_transform(json_extract(body::JSON, '$[*]'), lambda x: json_type(x) = 'OBJECT')) IS NOT FALSE)
), pages AS (
  SELECT source_file, line_no, landed_at,
         unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END) AS p,
         unnest(CASE WHEN json_type(j) = 'ARRAY' THEN range(json_array_length(j)::BIGINT) ELSE [0] END) AS page_index
  FROM valid
)
SELECT source_file, line_no, landed_at, page_index::INTEGER AS page_index,
       CASE WHEN json_type(p, '$.restaurants') = 'ARRAY' THEN json_array_length(p, '$.restaurants') ELSE 0 END::INTEGER AS listing_count,
       list_min(list_transform(json_extract(p, '$.restaurants[*].restaurant.R.res_id'), lambda x: TRY_CAST(json_extract_string(x, '$') AS BIGINT))) AS min_res_id
FROM pages
