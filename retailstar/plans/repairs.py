"""Repairs for quarantined order records whose fault is only in how a value is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.plans import orders_bronze

THOUSANDS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$"


def plain_amount(text: Column) -> Column:
    """An amount without a leading dollar sign and without thousands commas; other commas stay."""
    bare = F.regexp_replace(text, r"^\$", "")
    return F.when(bare.rlike(THOUSANDS), F.replace(bare, F.lit(","), F.lit(""))).otherwise(bare)


def files_with_status(order_rows: DataFrame) -> DataFrame:
    """Files in which at least one record has the eleventh field, so that the tenth is the order status."""
    return orders_bronze.parse_order_fields(order_rows).where("field_11 is not null").select("file_name").distinct()


def retype_rejects(rejects: DataFrame, status_files: DataFrame) -> DataFrame:
    """Quarantined records (with their layout) repaired and typed again; ``original`` holds each as it was.

    Repaired are amounts written with a dollar sign or thousands commas, times
    written day first, and records of ``status_files`` that lost their time, so
    that their status stands in its place. ``reject_reason`` is NULL where the
    record now passes every check.
    """
    original = F.struct(*rejects.columns).alias("original")
    lost_time = (F.col("layout") == "old") & F.col("has_status") & ~F.col("time_text").rlike("[0-9]")
    marked = rejects.select("*", original).join(status_files.withColumn("has_status", F.lit(True)), "file_name", "left")
    marked = marked.withColumn("lost_time", F.coalesce(lost_time, F.lit(False)))
    repaired = marked.withColumns(
        {
            "unit_price_cad": plain_amount(F.col("unit_price_cad")),
            "total_amount_cad": plain_amount(F.col("total_amount_cad")),
            "order_status": F.when(F.col("lost_time"), F.col("time_text")).otherwise(F.col("order_status")),
            "time_text": F.when(~F.col("lost_time"), F.regexp_replace("time_text", DAY_FIRST, "$3-$2-$1 $4:00")),
        }
    )
    return orders_bronze.type_order_records(repaired.drop("reason", "has_status", "lost_time"))
