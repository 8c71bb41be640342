-- Pairs of distinct records of one step whose time spans overlap.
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
SELECT a.job_step, a.job_id AS job_id_a, a.start_time AS start_a, b.job_id AS job_id_b, b.start_time AS start_b
FROM timed a JOIN timed b ON a.job_step = b.job_step
WHERE a.s IS NOT NULL AND a.e IS NOT NULL AND a.e >= a.s AND b.s IS NOT NULL AND b.e IS NOT NULL AND b.e >= b.s
  AND a.s <= b.e AND b.s <= a.e
  AND (a.s < b.s OR (a.s = b.s AND a.job_id < b.job_id)
       OR (a.s = b.s AND a.job_id = b.job_id AND (a.command, a.end_time, a.status) IS DISTINCT FROM (b.command, b.end_time, b.status)
           AND to_json(struct_pack(a.job_id, a.job_step, a.command, a.start_time, a.end_time, a.status)) < to_json(struct_pack(b.job_id, b.job_step, b.command, b.start_time, b.end_time, b.status))))
