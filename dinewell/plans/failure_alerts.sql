-- One alert per distinct FAILED record.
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
SELECT DISTINCT job_id, job_step AS subject, 'Status :FAILED' AS body,
       concat_ws(',', coalesce(job_id, ''), coalesce(job_step, ''), coalesce(command, ''), coalesce(start_time, ''), coalesce(end_time, ''), coalesce(status, '')) AS detail
FROM records WHERE status = 'FAILED'
