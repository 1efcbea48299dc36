"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """Per group of ``keys`` (NULL being a group): count and median of the
    whole-number column ``value``, the mean of the two middle ones if even.

    Values are first counted in ranges of ``width``. The counts tell which
    ranges hold the middle of a group, and only values in these are sorted, each
    distinct one once. So the largest sort is one range of one group.
    """
    counts = df.groupBy(*keys, F.floor(F.col(value) / width).alias("__range")).agg(F.count(F.lit(1)).alias("__n"))
    group = W.partitionBy(*keys)
    ranges = counts.withColumns(
        {"count": F.sum("__n").over(group), "__before": F.sum("__n").over(group.orderBy("__range")) - F.col("__n")}
    )
    first, second = F.floor((F.col("count") + 1) / 2), F.floor(F.col("count") / 2) + 1
    holds = lambda rank, before, n: (rank > before) & (rank <= before + n)
    middle = ranges.where(holds(first, F.col("__before"), F.col("__n")) | holds(second, F.col("__before"), F.col("__n")))
    middle = middle.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__range").alias("__middle"), "count", "__before")

    same: list[Column] = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    inside = df.withColumn("__range", F.floor(F.col(value) / width)).join(
        middle, functools.reduce(Column.__and__, same, F.col("__range") == F.col("__middle"))
    )
    values = inside.groupBy(*keys, "__range", "count", "__before", value).agg(F.count(F.lit(1)).alias("__n"))
    earlier = F.sum("__n").over(W.partitionBy(*keys, "__range").orderBy(value)) - F.col("__n") + F.col("__before")
    values = values.withColumn("__before", earlier)
    times = holds(first, F.col("__before"), F.col("__n")).cast("int") + holds(second, F.col("__before"), F.col("__n")).cast("int")
    total = F.sum(F.col(value) * times)
    return values.groupBy(*keys, "count").agg((total / 2).alias("median"))
