"""Keep one whole row per key: the first one under a total order, and bring the rows of a key together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


TASK_BYTES = 16 << 20  # of source files; their rows take some ten times as much when sorted in memory
MOST_TASKS = 200  # up to so many, rows are written for them without being sorted in memory first


def brought_together(df: DataFrame, key: str) -> DataFrame:
    """``df`` shuffled so that rows with the same ``key`` are in one task, ready to be sorted there.

    Large tables go to more tasks than the session's number of shuffle partitions
    if a task would otherwise have to sort much more than TASK_BYTES. The size is
    the one that Spark estimates from the files; it changes no result.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    tasks = min(MOST_TASKS, size // TASK_BYTES)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(key)
    return df.repartition(tasks, key)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each key by ``order_by``; NULL keys form one group.

    Written as ``row_number() ... = 1`` so Catalyst plans a partial
    WindowGroupLimit before the shuffle: every map task keeps only its best row
    per key, which bounds the shuffle by (tasks x keys) even when one key holds
    a large share of the rows. ``order_by`` should be a total order, otherwise
    the kept row among equal ones is arbitrary.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
