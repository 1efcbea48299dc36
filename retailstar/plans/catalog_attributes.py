"""The catalog's free-form attributes, flattened and profiled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _json_type(kind: F.Column) -> F.Column:
    return (
        F.when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def product_attributes_long(stg_products: DataFrame) -> DataFrame:
    """One row per (product, top-level attribute key): the key as written,
    its JSON type, and its value as text (the string itself, NULL for JSON
    null, compact JSON otherwise).

    The attributes text is read twice as maps with the same key order: as
    text values, which keeps each value's landed spelling, and as variants,
    which give the JSON type. Zipping the two entry lists keeps everything in
    one projection and an explode, with no shuffle.
    """
    rows = stg_products.where(
        F.col("product_id").isNotNull() & F.col("extra_attributes_json").startswith("{")
    )
    texts = F.map_entries(F.from_json("extra_attributes_json", "map<string,string>"))
    typed = F.map_entries(F.from_json("extra_attributes_json", "map<string,variant>"))
    pairs = rows.select("product_id", F.explode(F.arrays_zip(texts.alias("t"), typed.alias("v"))).alias("e"))
    return pairs.select(
        "product_id",
        F.col("e.t.key").alias("attribute"),
        _json_type(F.schema_of_variant(F.col("e.v.value"))).alias("value_type"),
        F.col("e.t.value").alias("value_text"),
    )


def catalog_attribute_profile(attributes_long: DataFrame) -> DataFrame:
    """Per (attribute, value type): the number of distinct products."""
    return attributes_long.groupBy("attribute", "value_type").agg(
        F.count_distinct("product_id").alias("products")
    )
