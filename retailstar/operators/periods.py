"""Slowly changing history: merge consecutive equal versions into periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_periods(
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    order_by: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key and run of consecutive versions with equal ``values``
    (NULL equal to NULL), with valid_from = the run's first ``at`` and
    valid_to = the next run's valid_from, or NULL for the current run.

    The window is partitioned by the entity key, so its size is the number of
    versions of one entity (loads of one product or store), not its orders.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.lag(v).over(w))
    starts = versions.withColumn("__changed", ~F.coalesce(same, F.lit(False)) | F.lag(at).over(w).isNull())
    starts = starts.where("__changed").drop("__changed")
    w2 = Window.partitionBy(*keys).orderBy(F.col(at))
    return starts.select(
        *keys,
        *values,
        F.col(at).alias("valid_from"),
        F.lead(at).over(w2).alias("valid_to"),
    )
