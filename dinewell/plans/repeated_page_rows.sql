-- Landed rows that occur more than once identically, with their copies.
SELECT source_file, line_no, landed_at, count(*) AS copies
FROM search_pages
GROUP BY source_file, line_no, landed_at, body
HAVING count(*) >= 2
