"""Silver: the current version of every order and product.

A later load always wins, however old its transaction: there is no lateness
cut-off, so corrections and status changes sent weeks later replace the
earlier version. Ties are broken by a total order so reruns pick the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.operators.latest import brought_together, latest_per_key

# Bronze columns in the order that picks an order's current version: the greatest wins, NULL lowest.
VERSION_ORDER = (
    "_ingested_at",
    "transaction_timestamp",
    "_file_name",
    "customer_id",
    "store_id",
    "city",
    "province",
    "product_id",
    "quantity",
    "unit_price_cad",
    "total_amount_cad",
    "order_status",
)

ORDER_PARTS = 256  # tasks that can share the writing of bucketed orders


def best_version_first() -> list[Column]:
    """Sort columns that put the current version of an order first."""
    return [F.col(c).desc_nulls_last() for c in VERSION_ORDER]


def as_bronze(stg_orders: DataFrame) -> DataFrame:
    """Silver orders under the column names of bronze, to compare them with newer versions."""
    return stg_orders.withColumnsRenamed({"transaction_at": "transaction_timestamp", "ingested_at": "_ingested_at"})


def stg_sales_orders(bronze_orders: DataFrame) -> DataFrame:
    """One row per order_id (NULL counting as one key): the version with the
    latest _ingested_at, then latest transaction time (NULL last), then the
    greatest _file_name and remaining columns. Status filters never apply
    before this choice, so a cancelled latest version is kept as cancelled.

    Rows are shuffled on order_id before they are sorted. Most orders have one
    version, so sorting before the shuffle as well would save little of it, and
    a task that reads a large piece of a compressed file would sort all of that.
    """
    latest = latest_per_key(brought_together(bronze_orders, "order_id"), ["order_id"], best_version_first())
    return latest.select(*silver_columns())


def bucketed_sales_orders(bronze_orders: DataFrame, buckets: int) -> DataFrame:
    """The same rows with ``bucket``, from 0 to ``buckets`` - 1, by hash of order_id.

    They lie ready to be written in folders by bucket: the shuffle that brings the
    versions of an order together leaves each bucket to a few tasks.
    """
    parts = buckets * max(1, ORDER_PARTS // buckets)
    rows = bronze_orders.withColumns({"bucket": order_bucket(buckets), "__part": order_bucket(parts)})
    return latest_per_key(brought_together(rows, "__part"), ["bucket", "__part", "order_id"], best_version_first()).select(*silver_columns(), "bucket")


def order_bucket(buckets: int) -> Column:
    """The number of an order's bucket."""
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def silver_columns() -> list[Column | str]:
    """The columns of silver orders, from bronze ones."""
    return [
        "order_id",
        "customer_id",
        "store_id",
        "city",
        "province",
        "product_id",
        "quantity",
        "unit_price_cad",
        "total_amount_cad",
        "order_status",
        F.col("transaction_timestamp").alias("transaction_at"),
        "_file_name",
        F.col("_ingested_at").alias("ingested_at"),
    ]


def attributes_json(text: str, parsed: str) -> F.Column:
    """The document's 'attributes' value as compact JSON text, from the
    document ``text`` column and its ``parsed`` variant column.

    Objects and arrays keep the key order and number spelling of the landed
    text (``get_json_object`` re-emits the parsed tokens); scalars are written
    as JSON; a missing key or JSON null gives NULL.
    """
    value = F.try_variant_get(F.col(parsed), "$.attributes", "variant")
    kind = F.schema_of_variant(value)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
        .when(nested, F.get_json_object(F.col(text), "$.attributes"))
        .otherwise(F.to_json(value))
    )


def stg_product_catalog(catalog_state: DataFrame) -> DataFrame:
    """One row per product_id (keyless documents are one NULL key): typed
    fields of the latest stored document, ties to the greatest payload text.

    price_cad may be a number or numeric text and is rounded half up to
    cents; a missing key or JSON null gives NULL, never a default.
    """
    latest = latest_per_key(
        catalog_state,
        ["product_id"],
        [F.col("_ingested_at").desc_nulls_last(), F.col("raw_payload").desc_nulls_last()],
    )
    doc = latest.select("*", F.try_parse_json("raw_payload").alias("__doc"))
    return doc.select(
        "product_id",
        F.try_variant_get("__doc", "$.name", "string").alias("product_name"),
        F.try_variant_get("__doc", "$.category", "string").alias("category"),
        F.try_variant_get("__doc", "$.subcategory", "string").alias("subcategory"),
        F.try_variant_get("__doc", "$.price_cad", "decimal(10,2)").alias("unit_price_cad"),
        F.try_variant_get("__doc", "$.is_active", "boolean").alias("is_active"),
        attributes_json("raw_payload", "__doc").alias("extra_attributes_json"),
        F.col("_ingested_at").alias("ingested_at"),
    )
