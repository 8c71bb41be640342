-- Per ISO file date against the previous one: restaurants added, removed and changed.
WITH iso AS (
  SELECT * FROM stored_listings
  WHERE res_id IS NOT NULL AND regexp_full_match(filedate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(filedate AS DATE) IS NOT NULL
), v AS (
  SELECT filedate, res_id, max(aggregate_rating) AS r, max(votes) AS vts FROM iso GROUP BY ALL
), dates AS (
  SELECT filedate, lag(filedate) OVER (ORDER BY filedate) AS prev_filedate FROM (SELECT DISTINCT filedate FROM iso)
)
SELECT d.filedate, d.prev_filedate,
  (SELECT count(*) FROM v c WHERE c.filedate = d.filedate AND c.res_id NOT IN (SELECT res_id FROM v p WHERE p.filedate = d.prev_filedate)) AS added,
  (SELECT count(*) FROM v p WHERE p.filedate = d.prev_filedate AND p.res_id NOT IN (SELECT res_id FROM v c WHERE c.filedate = d.filedate)) AS removed,
  (SELECT count(*) FROM v c JOIN v p ON c.res_id = p.res_id AND p.filedate = d.prev_filedate
     WHERE c.filedate = d.filedate AND (c.r, c.vts) IS DISTINCT FROM (p.r, p.vts)) AS changed
FROM dates d WHERE d.prev_filedate IS NOT NULL
