"""General operators on small frames built here, including NULL keys."""

import datetime as dt

from pyspark.sql import functions as F

from retailstar.operators import check_not_null, check_relationships, check_unique, collapse_periods, grain_profile, latest_per_key
from retailstar.operators.checks import Check, run_checks


def test_latest_per_key_null_key_is_one_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 2), (None, 5), ("b", None)], "k string, v int")
    got = {tuple(r) for r in latest_per_key(df, ["k"], [F.col("v").desc_nulls_last()]).collect()}
    assert got == {("a", 3), (None, 5), ("b", None)}


def test_collapse_periods(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    df = spark.createDataFrame(
        [("p", t[0], 1), ("p", t[1], 1), ("p", t[2], None), ("p", t[3], None), ("p", t[4], 1), ("q", t[0], 2)],
        "k string, at timestamp_ntz, price int",
    )
    got = {tuple(r) for r in collapse_periods(df, ["k"], "at", [F.col("at")], ["price"]).collect()}
    assert got == {("p", 1, t[0], t[2]), ("p", None, t[2], t[4]), ("p", 1, t[4], None), ("q", 2, t[0], None)}


def test_checks_fail_and_pass(spark):
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    child = spark.createDataFrame([("a",), ("c",), (None,)], "pid string")
    assert [tuple(r) for r in check_unique(parent, "id").collect()] == [("b", 2)]
    assert check_not_null(parent, "id").count() == 1
    assert [r["pid"] for r in check_relationships(child, "pid", parent, "id").collect()] == ["c"]
    suite = run_checks(
        {"p": parent, "c": child},
        [Check("p", "id", "unique"), Check("p", "id", "not_null"), Check("c", "pid", "relationships", "p", "id")],
    )
    got = {(r["model"], r["check"]): (r["failures"], r["passed"]) for r in suite.collect()}
    assert got == {("p", "unique"): (1, False), ("p", "not_null"): (1, False), ("c", "relationships"): (1, False)}
    clean = run_checks({"p": parent.where("id = 'a'")}, [Check("p", "id", "unique"), Check("p", "id", "not_null")])
    assert all(r["passed"] for r in clean.collect())


def test_grain_profile(spark):
    df = spark.createDataFrame([("s", "x", "AB"), ("s", "y", "AB"), ("s", "x", "AB"), (None, None, None)], "k string, c string, p string")
    got = {r["k"]: (r["combinations"], r["orders"]) for r in grain_profile(df, "k", ["c", "p"]).collect()}
    assert got == {"s": (2, 3), None: (1, 1)}
