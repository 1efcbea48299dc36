"""Dashboard figures: headline KPIs and revenue breakdowns.

Revenue is the sum of the fact's total_amount_cad over all statuses
(cancelled and returned orders count); an order count is the number of
distinct non-NULL order ids. fct_sales has one row per order id, so that
count is a plain ``count(order_id)``: no distinct aggregation, no extra
shuffle. Breakdowns that need a dimension aggregate the fact down to the
dimension key first and join the small result, so the big side is never
shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"


def revenue(c: str = "total_amount_cad") -> Column:
    """Sum of money, 0 when there is none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def order_count() -> Column:
    """Distinct non-NULL order ids of a fact slice (order_id is the fact key)."""
    return F.count("order_id")


def units() -> Column:
    """Sum of quantity, 0 when there is none."""
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint")


def _kpi_columns(rev: Column, orders: Column, qty: Column) -> list[Column]:
    return [
        rev.alias("total_revenue"),
        orders.alias("total_orders"),
        F.round(F.try_divide(rev, orders), 2).cast(MONEY_SUM).alias("average_order_value"),
        qty.alias("units_sold"),
    ]


def sales_kpis(fact: DataFrame) -> DataFrame:
    """One row: total_revenue, total_orders, average_order_value (rounded
    half up to cents, NULL with no orders) and units_sold."""
    agg = fact.agg(revenue().alias("r"), order_count().alias("o"), units().alias("u"))
    return agg.select(*_kpi_columns(F.col("r"), F.col("o"), F.col("u")))


def sales_kpis_by_status(fact: DataFrame) -> DataFrame:
    """The KPIs per order_status exactly as written (NULL one group)."""
    agg = fact.groupBy("order_status").agg(revenue().alias("r"), order_count().alias("o"), units().alias("u"))
    return agg.select("order_status", *_kpi_columns(F.col("r"), F.col("o"), F.col("u")))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and units per date_key (NULL one group)."""
    return fact.groupBy("date_key").agg(
        revenue().alias("revenue"), order_count().alias("orders"), units().alias("units")
    )


def _month_of(date_col: str = "date_key") -> list[Column]:
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue in calendar order, with the undated revenue as one row
    of NULL year, month and month_name.

    Year, month and month name are functions of the date key, so the fact is
    aggregated by month directly; matching the date dimension would give the
    same attributes, since that dimension holds exactly the fact's dates.
    """
    by_month = fact.groupBy(*_month_of()).agg(revenue().alias("revenue"), order_count().alias("orders"))
    return by_month.select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMM").alias("month_name"),
        (F.col("year") * 100 + F.col("month")).alias("sort_key"),
        "revenue",
        "orders",
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def _by_product(fact: DataFrame, *extra: str) -> DataFrame:
    """Fact measures pre-aggregated per product (and extra keys): the partial
    aggregation runs before the shuffle, so best sellers cost one row per task."""
    return fact.groupBy("product_id", *extra).agg(
        revenue().alias("revenue"), order_count().alias("orders"), units().alias("units")
    )


def _with_category(per_product: DataFrame, products: DataFrame) -> DataFrame:
    cats = products.select("product_id", "category").where(F.col("product_id").isNotNull())
    return per_product.join(cats, "product_id", "left")


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders and units per product category; unmatched products,
    NULL product ids and NULL categories form one NULL group."""
    rows = _with_category(_by_product(fact), products)
    return rows.groupBy("category").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
    )


def revenue_by_month_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per (year, month, category)."""
    per = fact.groupBy("product_id", *_month_of()).agg(revenue().alias("revenue"), units().alias("units"))
    rows = _with_category(per, products)
    return rows.groupBy("year", "month", "category").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("units").cast("bigint").alias("units")
    )


def revenue_by_city(fact_with_city: DataFrame) -> DataFrame:
    """Revenue and orders per shipping city exactly as written (NULL one
    group), taken from each order, never from the store dimension."""
    return fact_with_city.groupBy("city").agg(revenue().alias("revenue"), order_count().alias("orders"))


def revenue_by_store_month(fact: DataFrame) -> DataFrame:
    """Revenue, orders and units per (store, year, month)."""
    return fact.groupBy("store_id", *_month_of()).agg(
        revenue().alias("revenue"), order_count().alias("orders"), units().alias("units")
    )


def revenue_by_province_month(fact_with_city: DataFrame) -> DataFrame:
    """Revenue, orders and units per shipping province and calendar month
    (NULL province or date form NULL groups), for regional trend charts."""
    return fact_with_city.groupBy("province", *_month_of()).agg(
        revenue().alias("revenue"), order_count().alias("orders"), units().alias("units")
    )


def revenue_by_store_city(fact_with_city: DataFrame) -> DataFrame:
    """Revenue, orders and units per selling store and shipping city (NULL
    forms a group in each), to see how far each store ships."""
    return fact_with_city.groupBy("store_id", "city").agg(
        revenue().alias("revenue"), order_count().alias("orders"), units().alias("units")
    )


def top_products_by_revenue(fact: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each category (NULL one group),
    ranked by revenue descending, then product_id. Only products with a
    dimension row count; the ranking window runs on per-product totals."""
    per = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        revenue().alias("revenue"), units().alias("units")
    )
    dims = products.select("product_id", "product_name", "category").where(F.col("product_id").isNotNull())
    rows = per.join(dims, "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", "rank", "product_id", "product_name", "revenue", "units")


def order_status_mix_by_month(fact: DataFrame) -> DataFrame:
    """Orders per (year, month, status) and their share of the month's rows."""
    per = fact.groupBy(*_month_of(), "order_status").agg(F.count(F.lit(1)).alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("year", "month"))
    return per.select("year", "month", "order_status", "orders", (F.col("orders") / month_total).alias("share"))


def dashboard_figures(
    kpis: DataFrame, by_month: DataFrame, by_category: DataFrame, by_city: DataFrame
) -> DataFrame:
    """Every dashboard figure as (section, label, value)."""
    k = kpis.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("label"), F.col(n).cast(MONEY_SUM).alias("value"))
                    for n in ("total_revenue", "total_orders", "average_order_value", "units_sold")
                ]
            )
        ).alias("f")
    ).select(F.lit("kpi").alias("section"), "f.label", "f.value")
    m = by_month.select(
        F.lit("month").alias("section"),
        F.when(F.col("year").isNotNull(), F.format_string("%04d-%02d", "year", "month")).alias("label"),
        F.col("revenue").cast(MONEY_SUM).alias("value"),
    )
    c = by_category.select(F.lit("category").alias("section"), F.col("category").alias("label"), F.col("revenue").alias("value"))
    t = by_city.select(F.lit("city").alias("section"), F.col("city").alias("label"), F.col("revenue").alias("value"))
    return k.unionByName(m).unionByName(c).unionByName(t)
