"""Grain profiling: how many attribute combinations each key carries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grain_profile(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Per key (NULL one group): ``combinations`` = distinct attribute tuples
    (NULL a value), ``orders`` = rows. A dimension keyed on ``key`` that keeps
    these attributes would multiply joined rows by ``combinations``.

    Two aggregations: (key, attributes) first, which partial-aggregates before
    its shuffle so a hot key sends one row per task and tuple, then per key.
    """
    per_tuple = df.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("__rows"))
    return per_tuple.groupBy(key).agg(
        F.count(F.lit(1)).alias("combinations"), F.sum("__rows").alias("orders")
    )
