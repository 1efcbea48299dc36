-- Hourly distinct failed and total runs per task, repeated rows counted once.
WITH r AS (SELECT DISTINCT task_name, date_trunc('hour', scheduled_time) AS window_start, run_id, state = 'FAILED' AS failed FROM task_runs)
SELECT task_name, window_start, count(DISTINCT run_id) FILTER (WHERE failed) AS failed_runs, count(DISTINCT run_id) AS runs
FROM r GROUP BY task_name, window_start HAVING count(DISTINCT run_id) FILTER (WHERE failed) > 0
