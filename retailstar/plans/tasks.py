"""Reports on the scheduler's run log.

The log is exported with overlaps, so a run can appear several times; a run
is one run_id, described by its row with the latest completed_time (NULL
lowest) and, among equal rows, a fixed order of the remaining columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.latest import latest_per_key

DEFAULT_TASK = "tsk_auto_ingest_bronze"

# Columns that order the rows of one run, best first after completed_time.
_RUN_TIE_BREAKERS = ("state", "error_message", "scheduled_time", "task_name", "attempt")


def latest_run_rows(task_runs: DataFrame) -> DataFrame:
    """One row per run_id: the row with the latest completed_time."""
    order = [F.col("completed_time").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in _RUN_TIE_BREAKERS]]
    return latest_per_key(task_runs, ["run_id"], order)


def recent_task_runs(task_runs: DataFrame, as_of: Column | None = None, task: str = DEFAULT_TASK, hours: int = 2) -> DataFrame:
    """One task's runs scheduled in [as_of - hours, as_of], newest completion
    first (NULL first, ties by run_id descending), numbered by ``position``.
    ``as_of`` defaults to the task's latest scheduled time in the log.

    The scan is filtered on task and time before deduplication, so only the
    lookback window is shuffled; numbering happens on that small result.
    """
    runs = task_runs.where(F.col("task_name") == F.lit(task))
    if as_of is None:
        as_of = runs.select(F.max("scheduled_time")).scalar()
    lo = as_of - F.make_dt_interval(F.lit(0), F.lit(hours))
    window = runs.where((F.col("scheduled_time") >= lo) & (F.col("scheduled_time") <= as_of))
    latest = latest_run_rows(window)
    w = Window.orderBy(F.col("completed_time").desc_nulls_first(), F.col("run_id").desc())
    return latest.select(
        F.row_number().over(w).cast("int").alias("position"),
        "run_id",
        "task_name",
        "state",
        "completed_time",
        "error_message",
    )


def task_failure_summary(task_runs: DataFrame) -> DataFrame:
    """Per task: runs, failed and succeeded runs, failure rate, the latest
    successful completion and the message of the latest failed run (by
    scheduled time, then run id)."""
    runs = latest_run_rows(task_runs)
    failed = F.col("state") == "FAILED"
    succeeded = F.col("state") == "SUCCEEDED"
    per = runs.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failed"),
        F.count_if(succeeded).alias("succeeded"),
        F.max(F.when(succeeded, F.col("completed_time"))).alias("last_success"),
        F.max(F.when(failed, F.struct("scheduled_time", "run_id", "error_message"))).alias("__last_failure"),
    )
    return per.select(
        "task_name",
        "runs",
        "failed",
        "succeeded",
        (F.col("failed") / F.col("runs")).alias("failure_rate"),
        "last_success",
        F.col("__last_failure.error_message").alias("last_error"),
    )
