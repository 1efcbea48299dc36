"""Daily revenue forecast for the weeks after the last loaded date.

A seasonal-naive model with a level: each future date gets the mean revenue
of the same weekday over the whole history, scaled by the ratio of the recent
four weeks to all of it. The history is the daily
revenue table (one row per date), so the model works on a few hundred rows
per year of data, whatever the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28


def daily_revenue_forecast(daily: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """date_key, day_of_week, forecast_revenue (decimal), based_on_days,
    for ``horizon_days`` dates after the last dated sale."""
    dated = daily.where(F.col("date_key").isNotNull()).select("date_key", F.col("revenue").cast("double").alias("revenue"))
    last = dated.select(F.max("date_key")).scalar()
    start = dated.select(F.min("date_key")).scalar()
    # Calendar of the whole history, so days without sales count as zero.
    calendar = dated.sparkSession.range(1).select(F.explode(F.sequence(start, last)).alias("date_key"))
    hist = calendar.join(dated, "date_key", "left").select(
        "date_key",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        (F.col("date_key") > F.date_sub(last, 28)).alias("recent"),
    )
    level = hist.agg(F.try_divide(F.avg(F.when(F.col("recent"), F.col("revenue"))), F.avg("revenue"))).scalar()
    by_dow = hist.groupBy(F.dayofweek("date_key").alias("dow")).agg(
        F.avg("revenue").alias("mean_revenue"), F.count(F.lit(1)).alias("based_on_days")
    )
    future = dated.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("date_key")
    ).withColumn("dow", F.dayofweek("date_key"))
    out = future.join(by_dow, "dow", "left")
    return out.select(
        "date_key",
        F.date_format("date_key", "EEE").alias("day_of_week"),
        F.round(F.col("mean_revenue") * F.coalesce(level, F.lit(1.0)), 2).cast("decimal(38,2)").alias("forecast_revenue"),
        "based_on_days",
    ).orderBy("date_key")
