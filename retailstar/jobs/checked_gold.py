"""Publishing only gold rows that pass the declared checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.joins import skew_safe_left_join
from retailstar.plans import quality
from retailstar.tables import TableStore


def failed_null_checks(model: str) -> F.Column:
    """Names of the model's columns that must not be NULL and are."""
    columns = [c.column for c in quality.MODEL_CHECKS if c.model == model and c.kind == "not_null"]
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c} not_null")) for c in columns]), lambda x: x.isNotNull())


def failed_fact_checks(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The fact with ``failed_checks``: its NULL keys, and keys without a row in their dimension."""
    missing = []
    for column, dim in quality.RELATIONSHIPS:
        found = f"__{column}_found"
        keys = dims[dim].select(column, F.lit(True).alias(found))
        fact = skew_safe_left_join(fact, keys, column) if column == "customer_id" else fact.join(keys, column, "left")
        missing.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), F.lit(f"{column} relationships")))
    orphans = F.filter(F.array(*missing), lambda x: x.isNotNull())
    return fact.withColumn("failed_checks", F.concat(failed_null_checks("fct_sales"), orphans))


def publish_checked_gold(store: TableStore, gold: Mapping[str, DataFrame]) -> DataFrame:
    """Publish the five gold tables without the rows that fail a check, and
    those rows, with the checks they fail, as ``<table>_set_aside``.

    Dimensions are cleaned first, so facts of a product that was set aside go
    with it. All checks run on the written tables before readers see them; if
    one fails, the old tables stay. Returns rows published and set aside per
    table, and the revenue of facts set aside.
    """
    store.recover()
    changes, checked, aside = [], {}, {}
    for name in [n for n in gold if n != "fct_sales"] + ["fct_sales"]:
        if name == "fct_sales":
            rows = failed_fact_checks(gold[name], checked).select(*gold[name].columns, "failed_checks")
        else:
            rows = gold[name].withColumn("failed_checks", failed_null_checks(name))
        written = store.replace(f"{name}_checked", rows)
        good, bad = written.where(F.size("failed_checks") == 0).drop("failed_checks"), written.where(F.size("failed_checks") > 0)
        for table, df, read in ((name, good, checked), (f"{name}_set_aside", bad, aside)):
            change = store.stage(table, df)
            change["drop"] = store.data_paths(table)
            changes.append(change)
            read[name] = store.spark.read.schema(df.schema).parquet(*change["add"])
    failed = quality.run_model_checks(checked).where(~F.col("passed")).collect()
    if failed:
        raise ValueError(f"gold is not published, as checks fail: {failed}")
    store.publish_together(changes)

    lost = F.coalesce(F.sum("total_amount_cad"), F.lit(0)).cast("decimal(38,2)")
    revenue = aside["fct_sales"].agg(lost).first()[0]
    counts = [(n, checked[n].count(), aside[n].count(), revenue if n == "fct_sales" else None) for n in gold]
    return store.spark.createDataFrame(counts, "table_name string, published bigint, set_aside bigint, set_aside_revenue decimal(38,2)")
