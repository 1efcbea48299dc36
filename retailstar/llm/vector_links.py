"""Pairs of vectors with a high cosine, found through shared spherical caps.

Filters are directions put together from short random codewords, one per block
of coordinates. A vector belongs to every filter whose direction it leans to
by more than a threshold; these are found by extending block after block only
what can still reach the threshold (list decoding). Vectors at a small angle
share filters almost surely, others rarely, so only vectors with a common
filter are compared, and then exactly.

A filter with many vectors is cut into cells, each of which compares two
blocks of bounded size. Cells return link counts and just enough links to keep
groups connected, so a large group of copies never turns into all its pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import connected_components
from retailstar.llm.storage import saved

#: Unrelated vectors that share a filter, on average; and vectors of a block within a cell.
TOGETHER, BLOCK = 48, 1024
#: Independent sets of filters, and blocks of coordinates in each.
SETS, PARTS = 16, 2
#: Vectors with fewer coordinates all share one filter; their caps would be too coarse.
FEW = 16


GRID = np.linspace(-1, 1, 4001)


def beyond(dims: int) -> np.ndarray:
    """Share of random unit vectors that lean to a given direction by more than each value of GRID."""
    density = (1 - GRID**2).clip(0) ** ((dims - 3) / 2)
    return np.cumsum(density[::-1])[::-1] / density.sum()


@functools.lru_cache(maxsize=64)
def cap_plan(count: int, dims: int, cosine: float, missed: float) -> tuple[float, int]:
    """Threshold and number of filters for so many unit vectors.

    A filter holds a fixed number of unrelated vectors, whatever the count, and
    there are enough filters for a pair at the given cosine to share one with
    probability 1 - missed.
    """
    tail = beyond(dims)
    first = int(np.argmax(tail <= min(0.02, TOGETHER / max(count, 1))))
    threshold, lean = GRID[first], GRID[first:-1]
    # Of a pair, one leans by `lean`; the other must make up the rest across that direction.
    needed = (threshold - cosine * lean) / np.sqrt((1 - cosine**2) * (1 - lean**2))
    both = np.sum(-np.diff(tail[first:]) * np.interp(needed, GRID, beyond(dims - 1)))
    return float(threshold), math.ceil(math.log(1 / missed) / both)


@functools.lru_cache(maxsize=64)
def codewords(dims: int, each: int, number: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation and, per block of coordinates, `each` random codewords."""
    draw = np.random.default_rng([dims, number])
    turn = np.linalg.qr(draw.standard_normal((dims, dims)))[0]
    words = [draw.standard_normal((each, len(x))) for x in np.array_split(np.arange(dims), PARTS)]
    return turn, [w * math.sqrt(w.shape[1] / dims) / np.linalg.norm(w, axis=1, keepdims=True) for w in words]


def filters_of(vectors: np.ndarray, count: int, cosine: float, missed: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number wherever a unit vector exceeds a filter's threshold."""
    dims = vectors.shape[1]
    if dims < FEW:
        return np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    threshold, filters = cap_plan(count, dims, cosine, missed)
    each, found = math.ceil((filters / SETS) ** (1 / PARTS)), []
    for number in range(SETS):
        turn, words = codewords(dims, each, number)
        cuts = np.cumsum([w.shape[1] for w in words])[:-1]
        scores = [x @ w.T for x, w in zip(np.split(vectors @ turn, cuts, 1), words, strict=True)]
        row, code, total = np.arange(len(vectors)), np.full(len(vectors), number), np.zeros(len(vectors))
        for k, own in enumerate(scores):
            rest = sum((s.max(1) for s in scores[k + 1 :]), np.zeros(len(vectors)))
            reach = total[:, None] + own[row]
            kept, word = np.nonzero(reach >= threshold - rest[row][:, None])
            row, code, total = row[kept], code[kept] * each + word, reach[kept, word]
        found.append((row, code))
    row, code = (np.concatenate(x) for x in zip(*found, strict=True))
    return row, code


def assign_filters(batches: Iterator[pa.RecordBatch], count: int, cosine: float, missed: float) -> Iterator[pa.RecordBatch]:
    """node, vector and the sorted list of its filters."""
    for batch in batches:
        for a in range(0, batch.num_rows, 2000):
            part = batch.slice(a, 2000)
            lists = part.column("vector").to_pylist()
            found: list[list[int]] = [[] for _ in lists]
            by_size: dict[int, list[int]] = {}
            for k, v in enumerate(lists):
                by_size.setdefault(len(v), []).append(k)
            for dims, rows in by_size.items():
                x = np.array([lists[k] for k in rows], np.float64)
                row, code = filters_of(x / np.linalg.norm(x, axis=1, keepdims=True), count, cosine, missed)
                for r, c in zip(row.tolist(), code.tolist(), strict=True):
                    found[rows[r]].append(c << 12 | dims & 4095)
            yield pa.record_batch(
                [part.column("node"), part.column("vector"), pa.array([sorted(f) for f in found], pa.list_(pa.int64()))],
                ["node", "vector", "filters"],
            )


def compare_cell(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within the filters of a group of cells.

    A pair with several common filters counts in the lowest of them only.
    Returns (node, copies linked, null) and (node, 0, a node it is linked with).
    """
    out: list[pd.DataFrame] = []
    for (own, i, j), cell in rows.groupby(["filter", "i", "j"], sort=False):
        if len(cell) < 2:
            continue
        node, copies, block = (cell[c].to_numpy() for c in ("node", "copies", "block"))
        x = np.stack(cell["vector"].to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        close = np.triu(x @ x.T >= cosine, 1)
        if i != j:
            close &= block[:, None] != block
        if not close.any():
            continue
        lists = [f[f < own] for f in cell["filters"]]
        _, column = np.unique(np.concatenate(lists), return_inverse=True)
        held = np.zeros((len(cell), column.max(initial=-1) + 1), np.float32)
        held[np.repeat(np.arange(len(cell)), [len(f) for f in lists]), column] = 1
        first = close & (held @ held.T == 0)
        linked = (first * copies).sum(1) + (first * copies[:, None]).sum(0)
        out.append(pd.DataFrame({"node": node, "linked": linked, "other": None})[linked > 0])
        group = connected(close | close.T)
        out.append(pd.DataFrame({"node": node, "linked": 0, "other": node[group]})[group != np.arange(len(node))])
    return pd.concat(out) if out else pd.DataFrame({"node": [], "linked": [], "other": []})


def connected(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the lowest row that links lead to."""
    lowest = np.arange(len(close))
    while True:
        lower = np.minimum(lowest, np.where(close, lowest, len(close)).min(1))
        lower = lower[lower]
        if (lower == lowest).all():
            return lowest
        lowest = lower


def vector_links(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, missed: float = 1e-5
) -> DataFrame:
    """Per vector: id_col, n_links (other vectors linked directly), component_id and kept.

    Vectors are linked when their cosine in double precision is at least
    `cosine`; a pair right at that bound is missed with probability `missed`,
    closer ones far more rarely, and no pair below it is linked. component_id
    is the smallest id that links lead to; kept marks the vector with that id.
    Vectors that are null, zero, or hold null or non-finite numbers are linked
    with nothing, nor are vectors of different lengths. Equal vectors count as
    one while comparing. Rows that repeat an id are kept and count.
    """
    vectors = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", sound) & F.exists("vector", lambda x: x != 0), F.lit(False))
    vectors = vectors.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + 0.0)))
    rows = saved(vectors.withColumn("node", F.when(usable, F.xxhash64("vector"))))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"), F.first("vector").alias("vector"))
    nodes = saved(nodes)
    count = nodes.count()
    assigned = nodes.select("node", "vector").mapInArrow(
        functools.partial(assign_filters, count=count, cosine=cosine, missed=missed), "node bigint, vector array<double>, filters array<bigint>"
    )
    assigned = saved(assigned.join(nodes.select("node", "copies"), "node"))
    spread = assigned.select("*", F.explode("filters").alias("filter"))
    sizes = assigned.select(F.explode("filters").alias("filter")).groupBy("filter").count().where("count > 1")
    sizes = sizes.select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = spread.join(sizes, "filter").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cells = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumns({"i": F.least("block", "with"), "j": F.greatest("block", "with")}).drop("with", "blocks")
    batches = max(1, count // 1000)
    found = saved(
        cells.groupBy(F.pmod(F.xxhash64("filter"), F.lit(batches)).alias("batch"), "i", "j").applyInPandas(
            lambda rows: compare_cell(rows, cosine), "node bigint, linked bigint, other bigint"
        )
    )
    links = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    roots = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    joined = nodes.drop("vector").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = joined.groupBy("root").agg(F.min("smallest").alias("component_id"))
    joined = joined.join(groups, "root").select("node", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(joined, "node", "left").select(
        F.col("vec_id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
