"""Properties of the queries that have no single SQL statement: totals that
must agree, incremental and point-in-time results that must equal full
rebuilds, estimates within their error, and brute-force recomputations."""

import json
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar import queries as Q
from retailstar.jobs import incremental
from retailstar.plans import propensity


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_breakdowns_sum_to_total(spark, small):
    total = Q.sales_kpis(spark, small).first()["total_revenue"]
    for name in ("revenue_by_category", "revenue_by_city", "revenue_by_month", "daily_revenue", "revenue_by_store_month",
                 "revenue_by_month_category"):
        df = getattr(Q, name)(spark, small)
        assert df.agg(F.sum("revenue")).first()[0] == total, name
    by_status = Q.sales_kpis_by_status(spark, small).agg(F.sum("total_revenue")).first()[0]
    assert by_status == total
    dash = Q.refresh_sales_dashboard(spark, small)
    for section in ("month", "category", "city"):
        assert dash.where(F.col("section") == section).agg(F.sum("value")).first()[0] == total


def test_star_view_keeps_rows(spark, small):
    fact = Q.fct_sales(spark, small)
    star = Q.sales_star_view(spark, small)
    assert star.count() == fact.count()
    assert star.agg(F.sum("total_amount_cad")).first()[0] == fact.agg(F.sum("total_amount_cad")).first()[0]


def test_model_checks_agree_with_single_checks(spark, small):
    checks = {(r["model"], r["column_name"], r["check"]): r["failures"] for r in Q.run_model_checks(spark, small).collect()}
    assert len(checks) == 20
    orphans = {r["column_name"]: r["orphan_rows"] for r in Q.orphan_revenue_by_key(spark, small).collect()}
    assert checks[("fct_sales", "product_id", "relationships")] == orphans["product_id"]
    assert checks[("fct_sales", "product_id", "relationships")] == Q.check_orphan_product_ids(spark, small).count()
    nulls = Q.check_null_fact_keys(spark, small)
    assert checks[("fct_sales", "order_id", "not_null")] == nulls.where(F.col("null_columns").contains("order_id")).count()
    assert all(v == 0 for k, v in checks.items() if k[2] == "unique")


def test_incremental_merge_equals_rebuild(spark, small):
    full = multiset(Q.fct_sales(spark, small))
    assert multiset(Q.incremental_fact_merge(spark, small)) == full


def test_incremental_merge_writes_only_changed_orders(spark, small, monkeypatch):
    from retailstar.plans import orders_bronze
    from retailstar.session import new_run_dir
    from retailstar.sources.tables import read_source
    from retailstar.tables import TableStore

    rows = read_source(spark, small, "order_rows")
    middle = incremental.midpoint(rows, "landed_at")
    store = TableStore(spark, new_run_dir(spark, "merge-rerun"))
    first = orders_bronze.validate_order_rows(rows.where(F.col("landed_at") <= middle))
    incremental.merge_new_orders(store, first)
    before, stored = multiset(incremental.read_fact(store)), set(store.data_paths(incremental.SALES_VERSIONS))

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(incremental, "append_partitioned", stop)
        incremental.merge_new_orders(store, orders_bronze.validate_order_rows(rows))
    assert multiset(incremental.read_fact(store)) == before
    incremental.merge_new_orders(store, orders_bronze.validate_order_rows(rows))
    after = multiset(incremental.read_fact(store))
    assert after == multiset(Q.fct_sales(spark, small))
    paths = set(store.data_paths(incremental.SALES_VERSIONS))
    assert stored < paths and spark.read.parquet(*(paths - stored)).count() >= sum((after - before).values())
    written = spark.read.parquet(*(paths - stored)).where(F.col("ingested_at") <= middle)
    assert written.count() == 0

    incremental.merge_new_orders(store, orders_bronze.validate_order_rows(rows))
    assert set(store.data_paths(incremental.SALES_VERSIONS)) == paths
    incremental.compact_sales(store)
    assert multiset(incremental.read_fact(store)) == after
    assert store.read(incremental.SALES_VERSIONS).count() == sum(after.values())


def test_schema_evolution_keeps_rows(spark, small):
    assert multiset(Q.evolve_order_schema(spark, small)) == multiset(Q.validate_order_rows(spark, small))


def test_as_of_after_last_landing_equals_full(spark, small):
    from retailstar.sources.tables import read_source

    docs = read_source(spark, small, "catalog_docs")
    late = F.lit("2100-01-01 00:00:00").cast("timestamp_ntz")
    assert multiset(incremental.dim_products_as_of(docs, late)) == multiset(Q.dim_products(spark, small))
    rows = read_source(spark, small, "order_rows")
    assert multiset(incremental.sales_kpis_as_of(rows, late)) == multiset(Q.sales_kpis(spark, small))
    early = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    assert incremental.dim_products_as_of(docs, early).count() == 0
    k = incremental.sales_kpis_as_of(rows, early).first()
    assert (k["total_revenue"], k["total_orders"], k["average_order_value"], k["units_sold"]) == (0, 0, None, 0)


def test_backfill_ends_at_full_state(spark, small):
    runs = Q.backfill_daily_ingest(spark, small).collect()
    last = runs[-1]
    assert last["silver_orders"] == Q.stg_sales_orders(spark, small).count()
    assert last["revenue_to_date"] == Q.sales_kpis(spark, small).first()["total_revenue"]
    assert last["products"] == Q.stg_product_catalog(spark, small).where("product_id is not null").count()
    assert sum(r["orders_loaded"] for r in runs) == Q.validate_order_rows(spark, small).count()
    assert all(a["silver_orders"] <= b["silver_orders"] for a, b in zip(runs, runs[1:]))
    dates = [r["run_date"] for r in runs]
    assert all((b - a).days == 1 for a, b in zip(dates, dates[1:]))


def test_stopped_backfill_goes_on_after_its_last_runs(spark, small, monkeypatch):
    from retailstar.session import new_run_dir
    from retailstar.sources.tables import read_source
    from retailstar.tables import TableStore

    tables = read_source(spark, small, "order_rows"), read_source(spark, small, "catalog_docs")
    store = TableStore(spark, new_run_dir(spark, "backfill"))
    publish, calls = TableStore._publish, []

    def stop(*args):
        calls.append(args[1])
        if len(calls) == 5:  # the second runs are written, but only one of their tables is published
            raise InterruptedError
        return publish(*args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(TableStore, "_publish", stop)
        incremental.backfill_daily_ingest(store, *tables)
    assert store.read(incremental.BACKFILL_RUNS).count() == incremental.RUNS_AT_ONCE
    got = incremental.backfill_daily_ingest(store, *tables).collect()
    assert got == Q.backfill_daily_ingest(spark, small).collect()


def test_approximations_within_error(spark, small):
    fact = Q.fct_sales(spark, small).toPandas()
    est = {(r["year"], r["month"]): r["customers_estimate"] for r in Q.approx_distinct_customers_by_month(spark, small).collect()}
    f = fact.dropna(subset=["customer_id", "date_key"])
    exact = f.groupby([f.date_key.map(lambda d: d.year), f.date_key.map(lambda d: d.month)]).customer_id.nunique()
    assert set(est) == set(exact.index)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    units = fact.dropna(subset=["product_id", "quantity"]).groupby("product_id").quantity.sum()
    total = units.sum()
    top = {r["product_id"]: r["units_estimate"] for r in Q.approx_top_products_by_units(spark, small).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in top and abs(top[p] - u) <= 0.05 * abs(u)
        if u < 0.005 * total:
            assert p not in top


def test_quantiles_within_error(spark, small):
    fact = Q.fct_sales(spark, small).toPandas()
    dims = Q.dim_products(spark, small).toPandas()[["product_id", "category"]].dropna(subset=["product_id"])
    j = fact.merge(dims, on="product_id", how="left").dropna(subset=["total_amount_cad"])
    got = {r["category"]: r for r in Q.approx_order_value_quantiles_by_category(spark, small).collect()}
    for cat, g in j.groupby(j.category.fillna("<null>")):
        vals = sorted(float(v) for v in g.total_amount_cad)
        r = got[None if cat == "<null>" else cat]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(r[col] - exact) <= 0.05 * abs(exact) + 1e-9


def test_stratified_sample(spark, medium):
    a = Q.stratified_order_sample(spark, medium)
    assert multiset(a) == multiset(Q.stratified_order_sample(spark, medium))
    fact = Q.fct_sales(spark, medium)
    n = Counter(r["store_id"] for r in fact.select("store_id").collect())
    s = Counter(r["store_id"] for r in a.select("store_id").collect())
    for store, size in n.items():
        bound = 3 * math.sqrt(size * 0.01 * 0.99) + 1
        assert abs(s.get(store, 0) - 0.01 * size) <= bound
    sample, whole = multiset(a), multiset(fact)
    assert all(whole[row] >= n for row, n in sample.items())


def test_stratified_sample_sizes_are_exact(spark):
    from retailstar.operators.sample import stratified_sample

    sizes = {None: 130, "a": 2000, "b": 49, "c": 51, "d": 1}
    rows = [(store, k) for store, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "store string, size int")
    for seed in range(3):
        for bins in (7, 4096):
            drawn = [tuple(r) for r in stratified_sample(df, "store", [F.col("store"), F.col("size")], 0.01, seed, bins).collect()]
            assert len(set(drawn)) == len(drawn) and set(drawn) <= set(rows)
            assert Counter(store for store, _ in drawn) == {None: 1, "a": 20, "c": 1}


def auc(rows):
    rows = sorted(rows, key=lambda r: r[1])
    ranks, i = [], 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][1] == rows[i][1]:
            j += 1
        ranks += [(i + j + 1) / 2] * (j - i)
        i = j
    pos = sum(r[0] for r in rows)
    rank_sum = sum(rk for rk, r in zip(ranks, rows) if r[0] == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * (len(rows) - pos))


def test_return_propensity_out_of_fold(spark, medium):
    out = Q.return_propensity(spark, medium)
    rows = [(r["returned"], r["return_probability"]) for r in out.collect()]
    fact = Q.fct_sales(spark, medium)
    labelled = fact.where("order_status in ('delivered','returned') and order_id is not null").count()
    assert len(rows) == labelled
    assert all(0.0 <= p <= 1.0 for _, p in rows)
    assert auc(rows) >= 0.60


def test_out_of_fold_rates_ignore_own_fold(spark):
    rows = spark.createDataFrame(
        [(f"O{i}", i % 2, 0 if i < 10 else 1, "A") for i in range(20)],
        "order_id string, returned int, fold bigint, category string",
    )
    prior = spark.createDataFrame([(0, 0.5), (1, 0.5)], "fold bigint, prior double")
    rates = {r["fold"]: r["__w_category"] for r in propensity._out_of_fold_rates(rows, "category", prior).collect()}
    assert set(rates) == {0, 1}


def test_attributes_match_python_json(spark, small):
    stg = Q.stg_product_catalog(spark, small).collect()
    expected = set()
    for r in stg:
        if r["product_id"] is None or not (r["extra_attributes_json"] or "").startswith("{"):
            continue
        for k, v in json.loads(r["extra_attributes_json"]).items():
            kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "string" if isinstance(v, str)
                    else "array" if isinstance(v, list) else "object" if isinstance(v, dict) else "number")
            text = None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
            expected.add((r["product_id"], k, kind, text))
    got = {tuple(r) for r in Q.product_attributes_long(spark, small).collect()}
    assert got == expected
    profile = {(r["attribute"], r["value_type"]): r["products"] for r in Q.catalog_attribute_profile(spark, small).collect()}
    assert sum(profile.values()) == len(expected)


def test_task_reports_match_brute_force(spark, small):
    from retailstar.sources.tables import read_source

    runs = read_source(spark, small, "task_runs").collect()
    best = {}
    order = lambda r: (r["completed_time"] is not None, r["completed_time"] or 0)
    for r in runs:
        if r["run_id"] not in best or order(r) > order(best[r["run_id"]]):
            best[r["run_id"]] = r
    per = defaultdict(list)
    for r in best.values():
        per[r["task_name"]].append(r)
    got = {r["task_name"]: r for r in Q.task_failure_summary(spark, small).collect()}
    assert set(got) == set(per)
    for task, rs in per.items():
        failed = [r for r in rs if r["state"] == "FAILED"]
        assert got[task]["runs"] == len(rs) and got[task]["failed"] == len(failed)
        ok = [r["completed_time"] for r in rs if r["state"] == "SUCCEEDED" and r["completed_time"]]
        assert got[task]["last_success"] == (max(ok) if ok else None)
        if failed:
            last = max(failed, key=lambda r: (r["scheduled_time"], r["run_id"]))
            assert got[task]["last_error"] == last["error_message"]


def test_price_history_current_price_matches_catalog(spark, small):
    hist = Q.product_price_history(spark, small).where("is_current").select("product_id", "unit_price_cad")
    stg = Q.stg_product_catalog(spark, small).where("product_id is not null").select("product_id", "unit_price_cad")
    assert multiset(hist) == multiset(stg)


def test_ingest_report_laws(spark, small):
    rep = {r["feed"]: r for r in Q.ingest_landing_zone(spark, small).collect()}
    for r in rep.values():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_rejected"]
    assert rep["orders"]["table_rows"] == Q.validate_order_rows(spark, small).count()
    assert rep["catalog"]["table_rows"] == Q.catalog_upsert_state(spark, small).count()


def test_daily_refresh_stages(spark, small):
    stages = [tuple(r) for r in Q.daily_refresh(spark, small).collect()]
    assert [s[1] for s in stages] == ["ingest_catalog", "ingest_orders", "build_models", "test_models", "refresh_dashboard"]
    assert stages[2][2] == Q.fct_sales(spark, small).count()
    assert stages[3][2] == Q.run_model_checks(spark, small).where("not passed").count()


def test_daily_refresh_failure_keeps_tables_and_logs(spark, small):
    from retailstar.jobs import build, ingest
    from retailstar.session import new_run_dir
    from retailstar.sources.tables import read_source
    from retailstar.tables import TableStore

    store = TableStore(spark, new_run_dir(spark, "refresh-failure"))
    rows = read_source(spark, small, "order_rows")
    docs = read_source(spark, small, "catalog_docs")
    files = read_source(spark, small, "landing_files")
    build.daily_refresh(store, rows, docs, files)
    before = multiset(store.read("fct_sales"))
    broken = rows.withColumn("quantity", F.raise_error("landing file unreadable"))  # the order load fails
    with pytest.raises(Exception):
        build.daily_refresh(store, broken, docs, files)
    assert multiset(store.read("fct_sales")) == before
    log = store.read(build.RUN_LOG)
    assert log.where("state = 'FAILED' and stage = 'ingest_orders'").count() == 1
    assert store.read(ingest.RAW_ORDERS).count() == Q.validate_order_rows(spark, small).count()


@pytest.mark.parametrize("cutoff", ["2000-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_incremental_merge_at_extreme_cutoffs(spark, small, cutoff):
    from retailstar.session import new_run_dir
    from retailstar.sources.tables import read_source
    from retailstar.tables import TableStore

    store = TableStore(spark, new_run_dir(spark, "merge-cutoff"))
    rows = read_source(spark, small, "order_rows")
    merged = incremental.incremental_fact_merge(store, rows, F.lit(cutoff).cast("timestamp_ntz"), buckets=8)
    assert multiset(merged) == multiset(Q.fct_sales(spark, small))


def test_recent_task_runs_matches_brute_force(spark, medium):
    import datetime as dt

    from retailstar.plans import tasks
    from retailstar.sources.tables import read_source

    runs = read_source(spark, medium, "task_runs")
    rows = [r for r in runs.collect() if r["task_name"] == "tsk_auto_ingest_bronze"]
    as_of = max(r["scheduled_time"] for r in rows) - dt.timedelta(days=30)
    got = tasks.recent_task_runs(runs, F.lit(as_of).cast("timestamp_ntz"), hours=24 * 20).collect()
    window = [r for r in rows if as_of - dt.timedelta(hours=24 * 20) <= r["scheduled_time"] <= as_of]
    best = {}
    for r in window:
        key = (r["completed_time"] is not None, r["completed_time"] or dt.datetime.min)
        if r["run_id"] not in best or key > best[r["run_id"]][0]:
            best[r["run_id"]] = (key, r)
    expected = sorted(
        (r for _, r in best.values()),
        key=lambda r: (r["completed_time"] is not None, -(r["completed_time"] or dt.datetime.min).timestamp(), -r["run_id"]),
    )
    assert [r["position"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r["run_id"], r["completed_time"]) for r in sorted(got, key=lambda r: r["position"])] == [
        (r["run_id"], r["completed_time"]) for r in expected
    ]
    assert len(expected) > 1


def test_daily_revenue_forecast_shape(spark, small):
    import datetime as dt

    last = Q.daily_revenue(spark, small).where("date_key is not null").agg(F.max("date_key")).first()[0]
    rows = Q.daily_revenue_forecast(spark, small).collect()
    assert [r["date_key"] for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 29)]
    assert all(r["day_of_week"] == r["date_key"].strftime("%a") for r in rows)
    first = Q.daily_revenue(spark, small).agg(F.min("date_key")).first()[0]
    history = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    assert all(r["based_on_days"] == sum(d.weekday() == r["date_key"].weekday() for d in history) for r in rows)
    assert all(r["forecast_revenue"] is not None for r in rows)
