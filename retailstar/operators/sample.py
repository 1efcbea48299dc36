"""Reproducible stratified sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 1 << 53


def uniform_hash(row_key: list[Column], seed: int) -> Column:
    """A value in [0, 1) that depends only on the row key and the seed.

    Unlike ``rand(seed)`` it does not change with the partitioning, so the same
    input and seed always select the same rows.
    """
    return F.pmod(F.xxhash64(*row_key, F.lit(seed)), F.lit(_SCALE)) / F.lit(float(_SCALE))


def stratified_sample(
    df: DataFrame, stratum: str, row_key: list[Column], fraction: float, seed: int, bins: int = 4096
) -> DataFrame:
    """Draw round(``fraction`` x n) of the n rows of every stratum (NULL is one).

    The rows with the smallest hashes are drawn. Counts per stratum and hash
    bin tell in which bin the last drawn row lies, so nothing is sorted but
    the drawn rows and the rest of that bin, each bin on its own, however
    large a stratum is.
    """
    draw = uniform_hash(row_key, seed)
    rows = df.select(
        F.struct(*df.columns).alias("row"),
        F.col(stratum).alias("stratum"),
        draw.alias("draw"),
        F.floor(draw * bins).alias("bin"),
    )
    counts = rows.groupBy("stratum", "bin").agg(F.count(F.lit(1)).alias("size"))
    whole = Window.partitionBy("stratum")
    last = counts.select(
        F.col("stratum").alias("last_stratum"),
        F.col("bin").alias("last_bin"),
        "size",
        (F.sum("size").over(whole.orderBy("bin")) - F.col("size")).alias("before"),
        F.round(F.sum("size").over(whole) * F.lit(fraction)).alias("wanted"),
    ).where("before < wanted and wanted <= before + size")
    near = rows.join(last, F.col("stratum").eqNullSafe(F.col("last_stratum")) & (F.col("bin") <= F.col("last_bin")))
    place = F.row_number().over(Window.partitionBy("stratum", "bin").orderBy("draw", F.xxhash64("row")))
    return near.withColumn("place", place).where("bin < last_bin or before + place <= wanted").select("row.*")
