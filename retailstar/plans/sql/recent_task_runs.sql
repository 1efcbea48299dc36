-- The ingest task's runs in the two hours up to its latest scheduled time.
WITH t AS (SELECT * FROM task_runs WHERE task_name = 'tsk_auto_ingest_bronze'),
a AS (SELECT max(scheduled_time) AS as_of FROM t),
r AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY run_id ORDER BY completed_time DESC NULLS LAST,
      state DESC NULLS LAST, error_message DESC NULLS LAST, scheduled_time DESC NULLS LAST,
      task_name DESC NULLS LAST, attempt DESC NULLS LAST) AS rn
    FROM t, a WHERE scheduled_time BETWEEN as_of - INTERVAL 2 HOUR AND as_of
  ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY completed_time DESC NULLS FIRST, run_id DESC) AS INTEGER) AS position,
  run_id, task_name, state, completed_time, error_message
FROM r
