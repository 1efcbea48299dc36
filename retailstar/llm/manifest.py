"""A Merkle tree over a dataset: one root for all rows, and a proof for each row.

The leaves of a group are its rows in order. They are cut into blocks of equal,
aligned size, and each block hashes its own part of the tree. Then blocks work
as in a butterfly network: in every round, those at the same place of
neighbouring subtrees swap the roots of these subtrees, and all of them hash
the common parent. So every block comes to hold its whole way up to the root,
and nothing is ever handed down again. The roots of the groups are the leaves
of one more tree, built in the same way.

Digests are SHA-256 in lower-case hexadecimal digits. A parent is the digest of
its children's digests, one after the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retailstar.llm.storage import saved

#: Levels of the tree inside a block.
LEVELS = 7

STEPS = "array<struct<before:string,after:string>>"


def digest_of(*values: Column) -> Column:
    """Digest of the values of a row, each as its UTF-8 length, a colon and its text, or as - if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings(path: Column) -> Column:
    """The digests beside a row's way to the root, level by level, as one text."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path; another root than the manifest's tells of a change."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def dataset_manifest(rows: DataFrame, group: str, key: str, leaf: str, keep: Sequence[str] = (), fanout: int = 3, levels: int = LEVELS) -> DataFrame:
    """Columns keep, leaf, path, subroot (of the row's group) and root (of all groups) for every row.

    Rows of a group are leaves in the order of key, groups in the bytewise
    order of their names; null comes first in both. `path` holds, from the leaf
    up to the root, the digests before and after a node among its siblings.
    Rows with equal keys follow their digests. An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(F.col(leaf).alias("leaf"), *keep).alias("kept"))
    blocks, ways = grown(leaves, fanout, levels)
    roots = ways.where("block = 0").select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("root").alias("digest"), F.struct(F.col("group").alias("name")).alias("kept"))
    above = on_leaves(*grown(roots, fanout, levels), fanout, levels).select(
        F.col("kept.name").alias("group"), F.col("path").alias("above"), F.col("root").alias("top")
    )
    ways = ways.join(above, "group").select("group", "block", F.concat("path", "above").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root"))
    return on_leaves(blocks, ways, fanout, levels).select(*[f"kept.`{c}`" for c in keep], "kept.leaf", "path", "subroot", "root")


def numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with place, from 0 within their group, and total, the size of the group; no group passes through one task."""
    order = ["group", "key", "digest"]
    rows = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    runs = rows.groupBy("group", part).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    whole = W.partitionBy("group")
    before = F.sum("size").over(whole.orderBy("part")) - F.col("size")
    runs = runs.select("group", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("total"))
    return rows.withColumn("part", part).join(runs, ["group", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def parents(nodes: Column, fanout: int) -> Column:
    """The next level of the tree; the last parent may have fewer children, even one."""
    family = lambda k: F.array_join(F.slice(nodes, k * fanout + 1, fanout), "")
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int")), lambda k: F.sha2(family(k), 256))


def step(nodes: Column, first: Column, place: Column, fanout: int) -> Column:
    """What lies before and after the node at `place` among its siblings, which begin at `first`, in nodes."""
    before = F.array_join(F.slice(nodes, first + 1, place - first), "")
    after = F.array_join(F.slice(nodes, place + 2, first + fanout - 1 - place), "")
    return F.struct(before.alias("before"), after.alias("after"))


def grown(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of leaves with the tree inside them, and each block's way from its own root to that of its group."""
    width = fanout**levels
    placed = numbered(leaves).withColumn("block", F.floor(F.col("place") / width))
    height = F.size(F.filter(F.sequence(F.lit(0), F.lit(levels - 1)), lambda k: F.pow(F.lit(float(fanout)), k) < F.col("total")))
    blocks = saved(
        placed.groupBy("group", "block", "total")
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "kept"))).alias("leaves"))
        .select("group", "block", F.ceil(F.col("total") / width).alias("blocks"), height.alias("height"), "leaves")
    )
    climb = F.aggregate(F.sequence(F.lit(1), F.col("height")), F.col("leaves.digest"), lambda nodes, _: parents(nodes, fanout))
    root = F.when(F.col("height") == 0, F.col("leaves")[0]["digest"]).otherwise(climb[0])
    ways = saved(blocks.select("group", "block", "blocks", root.alias("root"), F.array().cast(STEPS).alias("path")))
    most, size = ways.agg(F.max("blocks")).first()[0] or 0, 1
    while size < most:
        ways, size = saved(swapped(ways, size, fanout)), size * fanout
    return blocks, ways


def swapped(ways: DataFrame, size: int, fanout: int) -> DataFrame:
    """One round: blocks at the same place of sibling subtrees, each of `size` blocks, swap roots and hash the parent.

    Where the last subtree of a group is smaller, its blocks also speak for the places that it lacks.
    """
    rising = ways.where(F.col("blocks") > size)
    tree, place = F.floor(F.col("block") / size), F.col("block") % size
    here = F.least(F.lit(size), F.col("blocks") - tree * size)
    sent = rising.select(
        "group", "blocks", F.floor(tree / fanout).alias("parent"), F.explode(F.sequence(place, F.lit(size - 1).cast("bigint"), here)).alias("place"),
        F.struct(tree.alias("tree"), "root").alias("node"), F.struct("block", "path").alias("home"),
    )
    home = F.when(F.col("home.block") % size == F.col("place"), F.col("home"))
    met = sent.groupBy("group", "blocks", "parent", "place").agg(F.array_sort(F.collect_list("node")).alias("nodes"), F.collect_list(home).alias("homes"))
    met = met.select("group", "blocks", F.col("nodes.root").alias("nodes"), F.inline("homes"))
    own = (F.floor(F.col("block") / size) % fanout).cast("int")
    risen = met.select(
        "group", "block", "blocks", F.sha2(F.array_join("nodes", ""), 256).alias("root"),
        F.array_append("path", step(F.col("nodes"), F.lit(0), own, fanout)).alias("path"),
    )
    return ways.where(F.col("blocks") <= size).unionByName(risen)


def on_leaves(blocks: DataFrame, ways: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Every leaf with its whole path: that inside its block, then the block's."""
    floors = F.aggregate(
        F.sequence(F.lit(1), F.lit(levels)),
        F.array(F.col("leaves.digest")),
        lambda done, k: F.when(k < F.col("height"), F.array_append(done, parents(F.element_at(done, -1), fanout))).otherwise(done),
    )
    both = blocks.join(ways.drop("blocks"), ["group", "block"]).withColumn("floors", F.slice(floors, F.lit(1), F.col("height")))

    def inside(place: Column) -> Column:
        def at(nodes: Column, level: Column) -> Column:
            own = F.floor(place / F.pow(F.lit(float(fanout)), level)).cast("int")
            return step(nodes, own - own % fanout, own, fanout)

        return F.transform(F.col("floors"), at)

    leaf = F.transform("leaves", lambda x, k: F.struct(x["kept"].alias("kept"), inside(k).alias("inside")))
    above = [c for c in ("subroot", "root") if c in ways.columns]
    return both.select(F.inline(leaf), "path", *above).withColumn("path", F.concat("inside", "path")).drop("inside")
