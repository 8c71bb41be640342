-- Files whose first landing came after that of files whose names sort later.
WITH files AS (
  SELECT source_file, min(landed_at) AS first_landed FROM search_pages GROUP BY source_file
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY source_file) AS name_rank FROM files
)
SELECT a.source_file, a.first_landed, a.name_rank,
       (SELECT count(*) FROM ranked b WHERE b.name_rank > a.name_rank AND b.first_landed < a.first_landed) AS overtaken_by
FROM ranked a
WHERE (SELECT count(*) FROM ranked b WHERE b.name_rank > a.name_rank AND b.first_landed < a.first_landed) > 0
