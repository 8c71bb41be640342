-- One row per (line, problem): extra fields, bad time, bad status, end before start.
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
)
, t AS (
  SELECT *,
         CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}') THEN try_strptime(start_time, '%Y-%m-%d_%H:%M:%S') END AS s,
         CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}') THEN try_strptime(end_time, '%Y-%m-%d_%H:%M:%S') END AS e
  FROM records
)
SELECT log_file, line_no, job_id, 'extra_fields' AS problem FROM t WHERE field_count > 6
UNION ALL SELECT log_file, line_no, job_id, 'bad_time' FROM t WHERE s IS NULL OR e IS NULL
UNION ALL SELECT log_file, line_no, job_id, 'bad_status' FROM t WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED')
UNION ALL SELECT log_file, line_no, job_id, 'ends_before_start' FROM t WHERE s IS NOT NULL AND e IS NOT NULL AND e < s
