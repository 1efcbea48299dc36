"""Gold: the sales star schema.

fct_sales has one row per silver order. The product dimension comes from the
catalog; the store, customer and date dimensions are derived from the orders.
Store and customer rows carry the shipping city of their latest order, which
is where the order went, not where the store is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.calendar import calendar_columns
from retailstar.operators.joins import hot_keys, skew_safe_left_join
from retailstar.operators.latest import latest_per_key

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "store_id",
    "product_id",
    "date_key",
    "order_status",
    "quantity",
    "unit_price_cad",
    "total_amount_cad",
    "transaction_at",
)

# Texts that mean true or false for a promoted boolean attribute (any case).
TRUE_TEXTS = ("true", "yes", "y", "t", "1")
FALSE_TEXTS = ("false", "no", "n", "f", "0")


def text_to_boolean(text: F.Column) -> F.Column:
    """true / false from the texts above (any case), else NULL."""
    t = F.lower(text)
    return F.when(t.isin(*TRUE_TEXTS), F.lit(True)).when(t.isin(*FALSE_TEXTS), F.lit(False))


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Products with attributes.color, .fill and .waterproof promoted to
    columns; inactive products stay. waterproof accepts JSON booleans and
    the texts in TRUE_TEXTS / FALSE_TEXTS."""
    attrs = stg_products.select("*", F.try_parse_json("extra_attributes_json").alias("__attrs"))
    return attrs.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "unit_price_cad",
        "is_active",
        F.try_variant_get("__attrs", "$.color", "string").alias("attribute_color"),
        F.try_variant_get("__attrs", "$.fill", "string").alias("attribute_fill"),
        text_to_boolean(F.try_variant_get("__attrs", "$.waterproof", "string")).alias("is_waterproof"),
        F.col("ingested_at").alias("updated_at"),
    )


def _latest_location(stg_orders: DataFrame, key: str) -> DataFrame:
    located = stg_orders.where(F.col(key).isNotNull())
    latest = latest_per_key(
        located,
        [key],
        [
            F.col("ingested_at").desc_nulls_last(),
            F.col("transaction_at").desc_nulls_last(),
            F.col("order_id").desc_nulls_last(),
        ],
    )
    return latest.select(key, "city", "province", F.col("ingested_at").alias("updated_at"))


def dim_stores(stg_orders: DataFrame) -> DataFrame:
    """One row per non-NULL store_id with the city and province of its
    latest loaded order. Exactly one row per store, so joins never fan out."""
    return _latest_location(stg_orders, "store_id")


def dim_customers(stg_orders: DataFrame) -> DataFrame:
    """One row per non-NULL customer_id with the city and province of their
    latest loaded order; the walk-in id is an ordinary key."""
    return _latest_location(stg_orders, "customer_id")


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """Calendar attributes of every date with an order. Only the date is
    deduplicated (a one-column aggregate with partial aggregation), and the
    attributes are computed on the distinct dates."""
    dates = (
        stg_orders.where(F.col("transaction_at").isNotNull())
        .select(F.to_date("transaction_at").alias("date_key"))
        .distinct()
    )
    return dates.select("date_key", *calendar_columns(F.col("date_key")))


def fct_sales(stg_orders: DataFrame) -> DataFrame:
    """One row per silver order (NULL key included): keys, status, measures,
    transaction time and its calendar date. Totals are not recomputed."""
    return stg_orders.select(
        "order_id",
        "customer_id",
        "store_id",
        "product_id",
        F.to_date("transaction_at").alias("date_key"),
        "order_status",
        "quantity",
        "unit_price_cad",
        "total_amount_cad",
        "transaction_at",
    )


def fct_sales_with_city(stg_orders: DataFrame) -> DataFrame:
    """fct_sales plus the order's own shipping city and province."""
    return fct_sales_with_extra(stg_orders, ("city", "province"))


def fct_sales_with_extra(stg_orders: DataFrame, degenerate: tuple[str, ...]) -> DataFrame:
    """fct_sales with extra silver columns carried as degenerate dimensions."""
    return stg_orders.select(
        *[c if c != "date_key" else F.to_date("transaction_at").alias("date_key") for c in FACT_COLUMNS],
        *degenerate,
    )


def sales_star_view(
    fact_with_city: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """The fact joined to all four dimensions with left lookups: every fact
    row is kept and a key with no dimension row gives NULL attributes.

    Each dimension has one row per key, so no join multiplies rows. Only the
    needed dimension columns are read. Stores and dates are few, so they are
    broadcast and cost the fact no shuffle. Products are looked up with a plain
    join: adaptive execution broadcasts them when their measured size allows.
    The customer dimension grows with the data and the walk-in customer can
    hold a large share of the fact, so that lookup salts hot keys over several
    tasks.
    """
    p = products.select("product_id", "product_name", "category")
    s = stores.select("store_id", F.col("city").alias("store_city"))
    c = customers.select("customer_id", F.col("city").alias("customer_city"))
    d = dates.select("date_key", "year", "month", "month_name")
    out = (
        fact_with_city.withColumnRenamed("city", "order_city")
        .join(p, "product_id", "left")
        .join(F.broadcast(s), "store_id", "left")
        .join(F.broadcast(d), "date_key", "left")
    )
    out = skew_safe_left_join(out, c, "customer_id", hot=hot_keys(fact_with_city, "customer_id"))
    return out.select(
        *FACT_COLUMNS,
        "order_city",
        "product_name",
        "category",
        "store_city",
        "customer_city",
        "year",
        "month",
        "month_name",
    )
