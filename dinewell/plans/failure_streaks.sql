-- Runs of two or more consecutive FAILED records per step in start order.
WITH lines AS (
  SELECT log_file, line_no, regexp_replace(line, '\r$', '') AS l FROM run_log_lines
), parsed AS (
  SELECT log_file, line_no,
         list_transform(regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN len(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS p
  FROM lines WHERE l <> ''
), records AS (
  SELECT log_file, line_no, len(p) AS field_count, p[1] AS job_id, p[2] AS job_step, p[3] AS command,
         p[4] AS start_time, p[5] AS end_time, p[6] AS status
  FROM parsed
), distinct_records AS (
  SELECT DISTINCT job_id, job_step, command, start_time, end_time, status FROM records
), timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}') THEN try_strptime(start_time, '%Y-%m-%d_%H:%M:%S') END AS s,
         CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}') THEN try_strptime(end_time, '%Y-%m-%d_%H:%M:%S') END AS e
  FROM distinct_records
)
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY job_step ORDER BY s, job_id NULLS FIRST, job_step NULLS FIRST, command NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST, status NULLS FIRST)
          - row_number() OVER (PARTITION BY job_step, status = 'FAILED' ORDER BY s, job_id NULLS FIRST, job_step NULLS FIRST, command NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST, status NULLS FIRST) AS island,
         row_number() OVER (PARTITION BY job_step ORDER BY s, job_id NULLS FIRST, job_step NULLS FIRST, command NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST, status NULLS FIRST) AS pos
  FROM timed WHERE s IS NOT NULL
)
SELECT job_step, arg_min(start_time, pos) AS first_start, arg_max(start_time, pos) AS last_start, count(*) AS failures
FROM ordered WHERE status = 'FAILED'
GROUP BY job_step, island HAVING count(*) >= 2
