-- Step outcomes as run-log records in UTC; a step without an end ends when it started.
WITH times AS (
  SELECT outcome_id, job_step, coalesce(command, 'NA') AS command, CASE WHEN failed THEN 'FAILED' ELSE 'SUCCESS' END AS status,
         make_timestamp(epoch_us(started_at)) AS s, make_timestamp(epoch_us(coalesce(ended_at, started_at))) AS e
  FROM step_outcomes
), records AS (
  SELECT outcome_id, strftime(s, '%d%m%y%m') || CAST(epoch_us(s) // 1000000 AS VARCHAR) AS job_id, job_step, command,
         strftime(s, '%Y-%m-%d_%H:%M:%S') AS start_time, strftime(e, '%Y-%m-%d_%H:%M:%S') AS end_time, status
  FROM times
)
SELECT *, concat_ws(',', job_id, job_step, command, start_time, end_time, status) AS line FROM records
