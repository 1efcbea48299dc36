"""Transaction time parsing for order fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: a date, or a date and time separated by a space or 'T'.
ORDER_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"


def parse_order_time(text: Column) -> Column:
    """Wall-clock timestamp_ntz from order time text; a date alone is
    midnight. NULL when the shape is wrong or the date or time does not exist
    (for example 2026-02-30 or 25:00:00)."""
    normal = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(
        F.replace(text, F.lit("T"), F.lit(" "))
    )
    return F.when(text.rlike(ORDER_TIME_TEXT), normal.try_cast("timestamp_ntz"))
