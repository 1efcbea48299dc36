"""Order and catalog history: versions, lateness, mismatches and
slowly changing histories of prices and store locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.latest import brought_together, latest_per_key
from retailstar.operators.median import exact_medians
from retailstar.operators.periods import collapse_periods
from retailstar.plans.reports import order_count, revenue, units
from retailstar.plans.silver import VERSION_ORDER

_US_PER_DAY = 86_400_000_000


def order_version_history(bronze_orders: DataFrame) -> DataFrame:
    """Per non-NULL order id: versions loaded (repeats included), distinct
    files, first and last load time, distinct status texts, and the status of
    its silver row.

    One aggregation on order_id. Distinct files and statuses are sets whose
    size is bounded by the files and statuses one order appears in, not by
    its rows. The silver row is the greatest version under the silver order
    with NULLs lowest, which is exactly the maximum of a struct of those
    columns, so its status comes from the same aggregation.
    """
    best = F.max(F.struct(*VERSION_ORDER, F.col("order_status").alias("__status")))
    return (
        bronze_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.size(F.collect_set("_file_name")).cast("bigint").alias("files"),
            F.min("_ingested_at").alias("first_loaded_at"),
            F.max("_ingested_at").alias("last_loaded_at"),
            F.size(F.collect_set("order_status")).cast("bigint").alias("statuses"),
            best["__status"].alias("final_status"),
        )
    )


def versions_per_load(bronze_orders: DataFrame) -> DataFrame:
    """The best version of each order (NULL being one) within every load time
    that carried it. A later load always wins, so this is also the order's
    state from that load to the next one. Rows are shuffled before they are
    sorted, as in silver orders."""
    best = F.max(F.struct(*VERSION_ORDER)).alias("best")
    orders = brought_together(bronze_orders, "order_id").groupBy("order_id", F.col("_ingested_at").alias("loaded_at"))
    return orders.agg(best).select("order_id", "loaded_at", "best.*")


def revenue_changes_by_load(bronze_orders: DataFrame) -> DataFrame:
    """Per load and calendar month whose revenue it changed: the change and
    the revenue afterwards.

    Each new version of an order takes the amount of the one before out of its
    month and adds its own, so only versions are moved, never whole states.
    """
    by_load = Window.partitionBy("order_id").orderBy("loaded_at")
    amount = F.coalesce("total_amount_cad", F.lit(0))
    versions = versions_per_load(bronze_orders).select(
        "loaded_at",
        F.col("transaction_timestamp").alias("at"),
        amount.alias("amount"),
        F.lag("transaction_timestamp").over(by_load).alias("old_at"),
        F.coalesce(F.lag(amount).over(by_load), F.lit(0)).alias("old_amount"),
    )
    entry = lambda at, change: F.struct(F.year(at).alias("year"), F.month(at).alias("month"), change.cast("decimal(38,2)").alias("change"))
    moves = F.array(entry("at", F.col("amount")), entry("old_at", -F.col("old_amount")))
    changes = versions.select("loaded_at", F.inline(moves))
    changes = changes.groupBy("loaded_at", "year", "month").agg(F.sum("change").cast("decimal(38,2)").alias("revenue_change"))
    so_far = F.sum("revenue_change").over(Window.partitionBy("year", "month").orderBy("loaded_at"))
    return changes.where("revenue_change <> 0").select("loaded_at", "year", "month", "revenue_change", so_far.cast("decimal(38,2)").alias("revenue"))


def order_status_durations(bronze_orders: DataFrame) -> DataFrame:
    """Per store and status change: how often orders made it, and the exact
    median of the days they had spent in the first status.

    A stay begins with the load that first shows a status and ends with the
    load that shows the next one; the store is that of the order afterwards.
    """
    versions = versions_per_load(bronze_orders.where("order_id is not null")).where("order_status is not null")
    by_load = Window.partitionBy("order_id").orderBy("loaded_at")
    begins = versions.withColumn("again", F.lag("order_status").over(by_load) == F.col("order_status")).where("again is null or not again")
    stays = begins.select(
        F.lead("store_id").over(by_load).alias("store_id"),
        F.col("order_status").alias("from_status"),
        F.lead("order_status").over(by_load).alias("to_status"),
        F.timestamp_diff("MICROSECOND", F.col("loaded_at"), F.lead("loaded_at").over(by_load)).alias("lasted"),
    ).where("to_status is not null")
    medians = exact_medians(stays, ["store_id", "from_status", "to_status"], "lasted", _US_PER_DAY)
    return medians.select(
        "store_id", "from_status", "to_status", F.col("count").alias("changes"), (F.col("median") / _US_PER_DAY).alias("median_days")
    )


def late_arriving_orders(stg_orders: DataFrame, lag_days: int = 7) -> DataFrame:
    """Silver orders loaded more than ``lag_days`` days after their
    transaction, with the whole days of delay. They stay in every other
    result; this only reports them."""
    lag_us = F.expr("timestampdiff(MICROSECOND, transaction_at, ingested_at)")
    late = stg_orders.where(F.col("transaction_at").isNotNull()).withColumn("__lag", lag_us)
    late = late.where(F.col("__lag") > F.lit(lag_days * _US_PER_DAY))
    return late.select(
        "order_id",
        "store_id",
        "transaction_at",
        "ingested_at",
        "_file_name",
        F.floor(F.col("__lag") / F.lit(_US_PER_DAY)).cast("int").alias("lag_days_actual"),
    )


def price_mismatch_orders(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose unit price differs from the product's catalog price.
    Only rows with both prices are compared; the small product side is
    joined after the fact rows are filtered."""
    f = fact.where(F.col("product_id").isNotNull() & F.col("unit_price_cad").isNotNull()).select(
        "order_id", "product_id", F.col("unit_price_cad").alias("order_price")
    )
    p = products.where(F.col("product_id").isNotNull() & F.col("unit_price_cad").isNotNull()).select(
        "product_id", F.col("unit_price_cad").alias("catalog_price")
    )
    j = f.join(p, "product_id", "inner").where(F.col("order_price") != F.col("catalog_price"))
    return j.select(
        "order_id",
        "product_id",
        "order_price",
        "catalog_price",
        (F.col("order_price") - F.col("catalog_price")).cast("decimal(10,2)").alias("difference"),
    )


def total_mismatch_orders(fact: DataFrame) -> DataFrame:
    """Fact rows whose total is not quantity x unit price, compared exactly
    in cents. Totals are reported, never corrected."""
    expected = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price_cad")).cast("decimal(38,2)")
    rows = fact.where(
        F.col("quantity").isNotNull() & F.col("unit_price_cad").isNotNull() & F.col("total_amount_cad").isNotNull()
    ).withColumn("expected_total", expected)
    rows = rows.where(F.col("total_amount_cad") != F.col("expected_total"))
    return rows.select(
        "order_id",
        "quantity",
        "unit_price_cad",
        "total_amount_cad",
        "expected_total",
        (F.col("total_amount_cad") - F.col("expected_total")).cast("decimal(38,2)").alias("difference"),
    )


def product_price_history(parsed_docs: DataFrame) -> DataFrame:
    """Price periods per product across catalog loads: one version per
    (file, product) (its greatest doc_no), consecutive equal prices merged.
    valid_to is the next period's start, NULL for the current one."""
    docs = parsed_docs.where(F.col("valid") & F.col("product_id").isNotNull())
    versions = latest_per_key(docs, ["file_name", "product_id"], [F.col("doc_no").desc()])
    versions = versions.select(
        "product_id",
        "file_name",
        "landed_at",
        F.try_variant_get(F.try_parse_json("payload"), "$.price_cad", "decimal(10,2)").alias("unit_price_cad"),
    )
    periods = collapse_periods(
        versions,
        ["product_id"],
        "landed_at",
        [F.col("landed_at"), F.col("file_name")],
        ["unit_price_cad"],
    )
    return periods.select(
        "product_id", "unit_price_cad", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def catalog_price_change_impact(fact: DataFrame, price_history: DataFrame) -> DataFrame:
    """Revenue, orders and units sold during each catalog price period, next
    to the product's previous price. Periods without sales have zeros; sales
    outside all periods form one row without a product.

    Each product's periods travel as one array, so a sale finds its period
    without a range join, and best-selling products can be split over tasks."""
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    periods = price_history.where("valid_to is null or valid_from < valid_to").select(
        "product_id",
        "unit_price_cad",
        F.lag("unit_price_cad").over(in_order).alias("previous_price_cad"),
        "valid_from",
        "valid_to",
    )
    spans = periods.groupBy("product_id").agg(F.collect_list(F.struct("valid_from", "valid_to")).alias("spans"))
    at = F.col("transaction_at")
    holds = F.filter("spans", lambda p: (p["valid_from"] <= at) & (p["valid_to"].isNull() | (at < p["valid_to"])))
    sold = fact.join(spans, "product_id", "left").withColumn("valid_from", F.get(holds, F.lit(0))["valid_from"])
    sold = sold.withColumn("product_id", F.when(F.col("valid_from").isNotNull(), F.col("product_id")))
    sums = sold.groupBy("product_id", "valid_from").agg(
        revenue().alias("revenue"), order_count().alias("orders"), units().alias("units")
    )
    figures = [
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "units")],
    ]
    within = periods.join(sums, ["product_id", "valid_from"], "left").select(*periods.columns, *figures)
    outside = sums.where(F.col("product_id").isNull())
    return within.unionByName(outside.select("product_id", "valid_from", *figures), allowMissingColumns=True)


def location_history(bronze_orders: DataFrame, key: str) -> DataFrame:
    """The city and province a dimension keyed on ``key`` (store or
    customer) would show after each load, as periods: per key and load time
    the candidate row (latest transaction, then greatest order id, city,
    province), consecutive equal locations merged.

    The first step keeps one row per (key, load) with a partial window limit
    before its shuffle, so a hot key's many orders reduce to one row per
    task; the period step then sees one row per key and load.
    """
    rows = bronze_orders.where(F.col(key).isNotNull())
    per_load = latest_per_key(
        rows,
        [key, "_ingested_at"],
        [
            F.col("transaction_timestamp").desc_nulls_last(),
            F.col("order_id").desc_nulls_last(),
            F.col("city").desc_nulls_last(),
            F.col("province").desc_nulls_last(),
        ],
    ).select(key, "_ingested_at", "city", "province")
    periods = collapse_periods(per_load, [key], "_ingested_at", [F.col("_ingested_at")], ["city", "province"])
    return periods.select(key, "city", "province", "valid_from", "valid_to")


def store_city_history(bronze_orders: DataFrame) -> DataFrame:
    """Periods of the city and province the store dimension shows."""
    return location_history(bronze_orders, "store_id")


def customer_city_history(bronze_orders: DataFrame) -> DataFrame:
    """Periods of the city and province the customer dimension shows."""
    return location_history(bronze_orders, "customer_id")


def quarantine_reason_summary(rejects: DataFrame) -> DataFrame:
    """Per order file and reject reason: rejected records and the smallest
    order id among them as an example (NULL when all are keyless)."""
    return rejects.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.min("order_id").alias("example_order_id")
    )
