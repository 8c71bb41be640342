-- Restaurant ids held two or more times within one partition, with the number
-- of distinct full rows among them (NULLs compare equal).
WITH versions AS (
  SELECT *, count(*) AS copies FROM stored_listings WHERE res_id IS NOT NULL GROUP BY ALL
)
SELECT filedate, res_id, sum(copies)::BIGINT AS rows, count(*) AS versions
FROM versions
GROUP BY filedate, res_id
HAVING sum(copies) >= 2
