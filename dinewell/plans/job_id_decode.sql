-- Job ids split into their ddMMyy date and epoch seconds, checked against the start.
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
SELECT job_id, job_step, command, start_time, end_time, status,
       try_strptime('20' || job_id[5:6] || '-' || job_id[3:4] || '-' || job_id[1:2], '%Y-%m-%d')::DATE AS id_date,
       TRY_CAST(job_id[9:] AS BIGINT) AS epoch_s,
       coalesce(TRY_CAST(job_id[9:] AS BIGINT) = epoch(s)::BIGINT, false) AS start_matches
FROM timed WHERE regexp_full_match(job_id, '[0-9]{9,}')
