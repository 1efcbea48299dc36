"""Nearest neighbours against computing all distances."""

import numpy as np
from pyspark.sql import functions as F

from retailstar.llm import nearest as module
from retailstar.llm.nearest import nearest

SCHEMA = "vec_id bigint, embedding array<float>"


def by_all_distances(rows, k=10):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    found = {}
    for q in np.flatnonzero(ids % 100 == 0):
        score = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [o for o in np.lexsort((ids, score)) if ids[o] != ids[q]][:k]
        found[int(ids[q])] = [(int(ids[o]), float(score[o])) for o in order]
    return found


def search(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", node string, score int")
    found = {}
    for r in sorted(nearest(df, F.col("vec_id") % 100 == 0, **options).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def recall(got, want):
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want])


def test_finds_nearly_all_neighbours(spark, medium, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((10, 64))
    x = centres[draw.integers(0, 10, 6000)] + draw.standard_normal((6000, 64)) * 0.7
    made_up = [(k, v.tolist()) for k, v in enumerate(x)]
    table = [tuple(r) for r in spark.read.parquet(f"{medium}/embeddings.parquet").select("vec_id", "embedding").collect()]
    for rows in (made_up, table):
        got, want = search(spark, rows), by_all_distances(rows)
        assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
        assert recall(got, want) >= 0.9
    monkeypatch.setattr(module, "BLOCK", 50)
    assert recall(search(spark, made_up[:1500]), by_all_distances(made_up[:1500])) >= 0.9


def test_few_vectors_copies_and_ties_are_exact(spark):
    rows = [(k, [float(k % 7 + 1), 1.0]) for k in range(300)] + [(k, [1.0, 1.0]) for k in range(300, 3000)]
    assert search(spark, rows) == by_all_distances(rows)
    few = [(k * 50, [k + 1.0, 0.0]) for k in range(5)]
    assert search(spark, few) == by_all_distances(few)


def test_unusable_vectors_and_odd_rows(spark):
    rows = [(100, None), (200, []), (300, [0.0, 0.0]), (400, [1.0, None]), (500, [float("nan"), 1.0]), (600, [float("inf"), 1.0])]
    rows += [(None, [1.0, 2.0]), (700, [1.0, 2.0]), (700, [1.0, 2.0]), (701, [1.0, 3.0]), (800, [1.0, 2.0, 3.0])]
    assert search(spark, rows) == {700: [(701, 1.0)]}
    assert search(spark, []) == {}
