"""Vector links against comparing every pair of vectors."""

import numpy as np

from retailstar.llm.vector_links import vector_links

SCHEMA = "vec_id bigint, embedding array<float>"


def by_all_pairs(rows, cosine=0.9):
    ids = [i for i, _ in rows]
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= cosine
    component = np.array(ids)
    for _ in rows:
        component = np.where(close, component, max(ids)).min(1)
    return {i: (int(c.sum()) - 1, int(g)) for i, c, g in zip(ids, close, component, strict=True)}


def test_finds_nearly_all_links_and_no_others(spark):
    draw = np.random.default_rng(5)
    x = draw.standard_normal((600, 64))
    near = x[:300] + draw.standard_normal((300, 64)) * draw.uniform(0, 0.5, (300, 1))
    hub = x[0] + draw.standard_normal((1500, 64)) * 0.1
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([x, near, x[:50], x[:50], hub]))]
    want = by_all_pairs(rows)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    assert all(got[i][0] <= want[i][0] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.999 * sum(n for n, _ in want.values())
    assert sum(got[i] == want[i] for i in got) >= 0.99 * len(rows)


def test_unusable_vectors_and_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0])]
    rows += [(7, [1.0, 2.0]), (8, [1.0, 2.0]), (8, [2.0, 4.0]), (9, [1.0, 2.0, 0.0])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", node int, vector string")
    got = sorted((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in vector_links(df).collect())
    assert got == [(i, 0, i, True) for i in range(1, 7)] + [(7, 2, 7, True), (8, 2, 7, False), (8, 2, 7, False), (9, 0, 9, True)]
    assert vector_links(spark.createDataFrame([], SCHEMA)).collect() == []
