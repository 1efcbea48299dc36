"""Moving repaired orders from quarantine to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.jobs.ingest import ORDER_QUARANTINE, RAW_ORDERS
from retailstar.plans import orders_bronze
from retailstar.plans.repairs import retype_rejects
from retailstar.tables import TableStore


def reload_repaired_orders(store: TableStore, status_files: DataFrame) -> DataFrame:
    """Append the quarantined orders that can be repaired to bronze, take them
    out of quarantine, and return them; the others stay there unchanged.

    They keep their file's landing time, so an old version never replaces one
    that was loaded later. Both tables change together: after a stop the next
    call finishes the move, and a rerun finds nothing left to repair.
    """
    store.recover()
    typed = retype_rejects(store.read(ORDER_QUARANTINE), status_files)
    recovered = store.stage(RAW_ORDERS, orders_bronze.accepted_orders(typed))
    rows = store.spark.read.parquet(*recovered["add"])
    if not rows.isEmpty():
        remaining = store.stage(ORDER_QUARANTINE, typed.where(F.col("reject_reason").isNotNull()).select("original.*"))
        remaining["drop"] = store.data_paths(ORDER_QUARANTINE)
        store.publish_together([recovered, remaining])
    return rows
