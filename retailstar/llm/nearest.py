"""Nearest neighbours through the order in which vectors see a set of pivots.

Close vectors have much the same pivots nearby, in much the same order. Each
vector is posted in the inverted files of its nearest pivots. A query reads the
files of a larger number of its own nearest pivots, ranks what it finds there by
the footrule distance of the two orders (how far all pivots are displaced, in
total), and computes true distances for the best part only.

Long files are cut into blocks that are searched apart, and only the few best
vectors of each block are passed on, so no pair of vectors is ever shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retailstar.llm.storage import saved

#: Pivots, drawn from the vectors of each length; files a vector is posted in, and files a query reads.
PIVOTS, POSTED, READ = 128, 4, 48
#: One in so many vectors of a block, but no fewer than LEAST, are compared exactly.
RERANKED, LEAST = 4, 64
#: Vectors and queries that meet in one task, on average.
BLOCK = 8192

Pivots = dict[int, tuple[int, np.ndarray]]


def order_of(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots of each vector, nearest first."""
    return np.argsort((pivots**2).sum(1) - 2 * vectors @ pivots.T, 1, kind="stable")


def see_pivots(batches: Iterator[pa.RecordBatch], pivots: Pivots, count: int) -> Iterator[pa.RecordBatch]:
    """Adds `files`, the numbers of the nearest pivots of each vector."""
    for batch in batches:
        lists = batch.column("vector").to_pylist()
        files: list[list[int]] = [[] for _ in lists]
        for size in {len(v) for v in lists}:
            rows = [k for k, v in enumerate(lists) if len(v) == size]
            first, own = pivots[size]
            for k, near in zip(rows, order_of(np.array([lists[k] for k in rows]), own)[:, :count] + first, strict=True):
                files[k] = near.tolist()
        yield pa.record_batch([*batch.columns, pa.array(files, pa.list_(pa.int32()))], [*batch.schema.names, "files"])


def search_block(posted: pa.Table, asking: pa.Table, pivots: Pivots, k: int) -> pa.Table:
    """The k best vectors of a block of one inverted file for each query that reads it.

    A vector that a query meets in several files counts in the first of them.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
    if posted.num_rows and asking.num_rows:
        x, y = (np.stack(t.column("vector").to_numpy()) for t in (posted, asking))
        node, smallest = (posted.column(c).to_numpy() for c in ("node", "smallest"))
        first, own = pivots[x.shape[1]]
        files, read = np.stack(posted.column("files").to_numpy()), asking.column("files").to_pylist()
        seen_x, seen_y = (np.argsort(order_of(v, own), 1).astype(np.int16) for v in (x, y))
        here = files == posted.column("file")[0].as_py()
        for q, name in enumerate(asking.column("node").to_pylist()):
            reads = np.zeros(first + len(own), bool)
            reads[read[q]] = True
            both = reads[files]
            rows = np.flatnonzero(here[np.arange(len(files)), both.argmax(1)] & (node != name))
            if len(rows) > LEAST:
                footrule = np.abs(seen_x[rows] - seen_y[q]).sum(1, dtype=np.int32)
                kept = max(LEAST, -(-len(rows) // RERANKED))
                rows = rows[footrule <= np.partition(footrule, kept - 1)[kept - 1]]
            score = np.sqrt(((x[rows] - y[q]) ** 2).sum(1))
            best = np.lexsort((smallest[rows], score))[:k]
            found.append((np.full(len(best), name), node[rows[best]], smallest[rows[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 4
    kinds = {"query": pa.int64(), "node": pa.int64(), "smallest": pa.int64(), "score": pa.float64()}
    return pa.table({name: pa.array(c, kind) if found else pa.array([], kind) for (name, kind), c in zip(kinds.items(), columns, strict=True)})


def nearest(vectors: DataFrame, asking: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns query_id, rank (from 1), id_col and score: the k nearest vectors of each row for which `asking` holds.

    score is the Euclidean distance in double precision, ties go to the smaller
    id. All vectors but the query's own are searched; a few neighbours may be
    missed. With fewer than k others, all are returned. Vectors that are null,
    zero, or hold null or non-finite numbers take no part, nor do rows without
    an id; vectors of different lengths are not compared (of these, there
    should be few). Rows that repeat id and vector count once; an id with
    several vectors is searched for each, and never finds itself.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), asking.alias("asks"))
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", sound) & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + 0.0)).withColumn("node", F.xxhash64("vector"))
    nodes = saved(rows.groupBy("node").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("smallest"), F.max("asks").alias("asks")))
    ids = saved(rows.groupBy("node", "vec_id").agg(F.max("asks").alias("asks")))

    order = W.partitionBy(F.size("vector")).orderBy("node")
    drawn = nodes.withColumn("n", F.row_number().over(order)).where(F.col("n") <= PIVOTS).select("vector").collect()
    by_size: dict[int, list[list[float]]] = {}
    for r in drawn:
        by_size.setdefault(len(r["vector"]), []).append(r["vector"])
    firsts = np.cumsum([0, *map(len, by_size.values())]).tolist()
    pivots = {size: (first, np.array(own)) for first, (size, own) in zip(firsts, by_size.items(), strict=False)}

    seen = "node bigint, vector array<double>, smallest bigint, files array<int>"
    posted = nodes.select("node", "vector", "smallest").mapInArrow(functools.partial(see_pivots, pivots=pivots, count=POSTED), seen)
    readers = nodes.where("asks").select("node", "vector", "smallest").mapInArrow(functools.partial(see_pivots, pivots=pivots, count=READ), seen)
    posted, readers = saved(posted), saved(readers)
    sizes = lambda df, name: df.select(F.explode("files").alias("file")).groupBy("file").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = saved(sizes(posted, "is").join(sizes(readers, "js"), "file"))

    def spread(side: DataFrame, own: str, parts: str, other: str, times: str) -> DataFrame:
        """Each vector in its block of every file it belongs to, once for each block of the other side."""
        counts = blocks.select(*[F.col(c).alias(c) for c in blocks.columns])
        side = side.withColumn("file", F.explode("files")).join(counts, "file")
        side = side.withColumn(own, F.pmod(F.xxhash64("node"), F.col(parts)).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(times) - 1))).drop("is", "js")

    left, right = spread(posted, "i", "is", "j", "js"), spread(readers, "j", "js", "i", "is")
    cell = ["file", "i", "j"]
    met = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(
        lambda a, b: search_block(a, b, pivots, k), "query bigint, node bigint, smallest bigint, score double"
    )
    best = met.withColumn("n", F.row_number().over(W.partitionBy("query").orderBy("score", "smallest"))).where(F.col("n") <= k)
    best = best.select("query", "node", "score").union(nodes.where("asks").select("node", "node", F.lit(0.0)))

    # Copies of a vector have one node; of many, the k + 1 with the smallest ids are enough.
    few = ids.withColumn("n", F.row_number().over(W.partitionBy("node").orderBy("vec_id"))).where(F.col("n") <= k + 1).select("node", "vec_id")
    lists = best.join(few, "node").groupBy("query").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("found"))
    asked = ids.where("asks").select(F.col("node").alias("query"), F.col("vec_id").alias("query_id")).join(lists, "query")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return asked.select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.vec_id").alias(id_col), F.col("x.score").alias("score")
    )
