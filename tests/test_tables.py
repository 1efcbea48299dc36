"""Versioned table publishing: replace, append, schema evolution, failures."""

import pytest
from pyspark.sql import types as T

from retailstar.session import new_run_dir
from retailstar.tables import TableStore


def test_replace_append_evolve(spark):
    store = TableStore(spark, new_run_dir(spark, "tables"))
    narrow = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    store.replace("t", narrow)
    wide = T.StructType(narrow.schema.fields + [T.StructField("status", T.StringType())])
    store.evolve("t", wide)
    v = len(store.versions("t"))
    store.evolve("t", wide)  # adding columns that exist changes nothing
    assert len(store.versions("t")) == v
    store.append("t", spark.createDataFrame([(3, "c", "new")], wide))
    rows = sorted(tuple(r) for r in store.read("t").collect())
    assert rows == [(1, "a", None), (2, "b", None), (3, "c", "new")]


def test_failed_write_keeps_previous_version(spark):
    store = TableStore(spark, new_run_dir(spark, "tables"))
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    bad = spark.createDataFrame([("oops",)], "x string").selectExpr("assert_true(false, 'boom') as x")
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert [tuple(r) for r in store.read("t").collect()] == [(1,)]


def test_missing_table(spark):
    store = TableStore(spark, new_run_dir(spark, "tables"))
    assert not store.exists("nothing")
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
