-- Files landed two or more times, and whether every landing holds the same
-- set of distinct (line_no, body) pairs.
WITH landings AS (
  SELECT source_file, landed_at,
         list_sort(list_distinct(list(line_no::VARCHAR || chr(1) || body))) AS content
  FROM search_pages GROUP BY source_file, landed_at
)
SELECT source_file, count(*) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT content) = 1 AS same_content
FROM landings
GROUP BY source_file
HAVING count(*) >= 2
