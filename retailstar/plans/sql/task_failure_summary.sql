-- Run outcomes per task, a run described by its latest-completed row.
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY completed_time DESC NULLS LAST,
      state DESC NULLS LAST, error_message DESC NULLS LAST, scheduled_time DESC NULLS LAST,
      task_name DESC NULLS LAST, attempt DESC NULLS LAST) AS rn
    FROM task_runs
  ) WHERE rn = 1
)
SELECT task_name, count(*) AS runs, count(*) FILTER (WHERE state = 'FAILED') AS failed,
  count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
  CAST(count(*) FILTER (WHERE state = 'FAILED') AS DOUBLE) / count(*) AS failure_rate,
  max(completed_time) FILTER (WHERE state = 'SUCCEEDED') AS last_success,
  arg_max(error_message, (scheduled_time, run_id)) FILTER (WHERE state = 'FAILED') AS last_error
FROM r GROUP BY task_name
