"""Declarative key checks on tables: unique, not_null and relationships.

Each check returns its failing rows and passes when there are none.
``run_checks`` counts the failures of a whole suite in one small DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count
    as ``occurrences``. The count is a hash aggregate with map-side partial
    counts, so a hot value costs one row per task in the shuffle."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` in the parent.

    A left anti join on equality (NULL never matches). Only the parent's key
    is read, so the build side is as narrow as it can be.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is 'unique', 'not_null' or 'relationships'."""

    model: str
    column: str
    kind: str
    parent: str | None = None
    parent_field: str | None = None


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: model, column_name, check, failures, passed.

    unique counts the non-NULL values that appear more than once; not_null
    counts NULL rows; relationships counts child rows whose non-NULL key has
    no parent. All not_null checks of one table share a single aggregation.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for model, model_checks in by_model.items():
        df = tables[model]
        not_null = [c for c in model_checks if c.kind == "not_null"]
        if not_null:
            counts = df.agg(
                *[F.count_if(F.col(c.column).isNull()).alias(f"c{i}") for i, c in enumerate(not_null)]
            )
            parts.append(
                counts.select(
                    F.explode(
                        F.array(
                            *[
                                F.struct(
                                    F.lit(i).alias("pos"),
                                    F.lit(model).alias("model"),
                                    F.lit(c.column).alias("column_name"),
                                    F.lit("not_null").alias("check"),
                                    F.col(f"c{i}").alias("failures"),
                                )
                                for i, c in enumerate(not_null)
                            ]
                        )
                    ).alias("r")
                ).select("r.model", "r.column_name", "r.check", "r.failures")
            )
        for c in model_checks:
            if c.kind == "unique":
                failing = check_unique(df, c.column)
            elif c.kind == "relationships":
                # Rows are counted per key first, so that a hot key is one row in the join.
                keys = df.groupBy(c.column).agg(F.count(F.lit(1)).alias("__rows"))
                failing = check_relationships(keys, c.column, tables[c.parent], c.parent_field)
            else:
                continue
            failures = F.count(F.lit(1)) if c.kind == "unique" else F.coalesce(F.sum("__rows"), F.lit(0))
            parts.append(
                failing.agg(failures.alias("failures")).select(
                    F.lit(c.model).alias("model"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.kind).alias("check"),
                    "failures",
                )
            )
    if not parts:
        return spark.createDataFrame([], "model string, column_name string, check string, failures bigint, passed boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
