-- Day-of-month keys shared by two or more distinct extract dates.
WITH files AS (
  SELECT regexp_extract(extract_file, '.*(\d{4}-\d{2}-\d{2})', 1) AS date, count(*) AS n
  FROM extract_lines GROUP BY extract_file
)
SELECT right(date, 2) AS day_key, list_sort(list_distinct(list(date))) AS dates, sum(n)::BIGINT AS lines
FROM files
GROUP BY right(date, 2)
HAVING count(DISTINCT date) >= 2
