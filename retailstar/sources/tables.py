"""Reading the landed tables (Parquet, one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: later ``select`` and
    ``where`` calls reach the scan as ReadSchema and PushedFilters.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

