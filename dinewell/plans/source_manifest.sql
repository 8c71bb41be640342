-- Distinct landed files in code-point name order, numbered from 1 and dated
-- 2023-07-01 plus (ordinal - 1) days.
SELECT source_file, ordinal,
       strftime(DATE '2023-07-01' + CAST(ordinal - 1 AS INTEGER), '%Y-%m-%d') AS filedate
FROM (SELECT source_file, row_number() OVER (ORDER BY source_file) AS ordinal
      FROM (SELECT DISTINCT source_file FROM search_pages))
