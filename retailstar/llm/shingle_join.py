"""Near-duplicate documents by Jaccard similarity of their word shingles, exactly.

Two texts can only be similar if they share one of their first tokens in some
common order (prefix filtering). The order puts rare tokens first. A rare
token is indexed alone. Where frequent tokens reach into a text's prefix, the
prefix is extended to the whole set, and pairs of neighbouring frequent tokens
are indexed instead: each token that two texts don't share parts at most one
such pair, and similar texts have more neighbours than can be parted. So no
similar pair is missed, and a passage in many texts brings few candidates.

Texts with equal shingle sets are one node from the start. Every node is first
compared with its strongest partner only, which joins most groups of copies;
after that, pairs still in different groups are compared one by one. Groups of
near copies thus cost comparisons in proportion to their size, not its square.
Before that, parity sketches rule out most pairs that share keys only: each
bit says whether a set has an odd number of tokens there, so two sets differ
in at least as many tokens as their sketches differ in bits.

Which tokens count as frequent comes from counts over all documents in a
sketch of fixed size; it decides only how tokens are indexed, never a result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retailstar.llm.components import connected_components
from retailstar.llm.storage import saved
from retailstar.llm.words import PLACE, chunks, mix, shingle_sets

#: The counting sketch: so many counters, dealt out in ranges of one width.
COUNTERS, WIDTH = 1 << 27, 1 << 16
#: Counters this far above what chance fills them with mark frequent tokens.
FREQUENT = 3
#: So many nodes stand for all that share a key while groups are being joined.
HUBS = 4
#: Columns of the parity sketch, 64 bits each.
SKETCH = [f"odd{k}" for k in range(8)]


def node_of(tokens: np.ndarray) -> int:
    """One number for a shingle set, equal for equal sets."""
    total = np.add.reduce(mix(tokens ^ PLACE[0])) + np.uint64(len(tokens))
    return int(mix(np.array([total]))[0].astype(np.int64))


def sketch_of(tokens: np.ndarray) -> np.ndarray:
    bits = 64 * len(SKETCH)
    counts = np.bincount((tokens >> np.uint64(32)).astype(np.int64) % bits, minlength=bits)
    return np.packbits(counts & 1).view(np.int64)


def describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = shingle_sets(part.column("text"), size)
            sketches = np.array([sketch_of(s) for s in sets], np.int64).reshape(-1, len(SKETCH))
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                }
                | {name: pa.array(sketches[:, k]) for k, name in enumerate(SKETCH)}
            )


def by_range(tokens: np.ndarray) -> pa.RecordBatch:
    """The counters of hashes, two bytes each, in one row per range of counters."""
    at = np.sort((tokens & np.uint64(COUNTERS - 1)).astype(np.uint32))
    cuts = np.searchsorted(at, np.arange(0, COUNTERS + 1, WIDTH, dtype=np.int64))
    low = (at % WIDTH).astype(np.uint16)
    used = np.flatnonzero(np.diff(cuts))
    rows = [low[cuts[r] : cuts[r + 1]].tobytes() for r in used]
    return pa.record_batch({"range": pa.array(used, pa.int32()), "tokens": pa.array(rows, pa.binary())})


def deal_tokens(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for batch in batches:
        for part in chunks(batch, "text"):
            held += shingle_sets(part.column("text"), size)
            if sum(map(len, held)) > 2_000_000:
                yield by_range(np.concatenate(held))
                held = []
    if held:
        yield by_range(np.concatenate(held))


def deal_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield by_range(batch.column("node").to_numpy().view(np.uint64))


def count_tokens(batches: Iterator[pa.RecordBatch], frequent: bool) -> Iterator[pa.RecordBatch]:
    """Per range of counters, one bit each: whether it counted anything, or what only frequent tokens reach.

    Rows come sorted by range, so only one range is counted at a time.
    """

    def marks(r: int, c: np.ndarray) -> pa.RecordBatch:
        mean = c.mean()
        bits = np.packbits(c >= (FREQUENT + mean + 4 * mean**0.5 if frequent else 1))
        return pa.record_batch({"range": pa.array([r], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary())})

    own, counts = None, np.zeros(WIDTH, np.int64)
    for batch in batches:
        for r, tokens in zip(batch.column("range").to_pylist(), batch.column("tokens"), strict=True):
            if r != own:
                if own is not None:
                    yield marks(own, counts)
                own, counts = r, np.zeros(WIDTH, np.int64)
            counts += np.bincount(np.frombuffer(tokens.as_buffer(), np.uint16), minlength=WIDTH)
    if own is not None:
        yield marks(own, counts)


def bitmap(dealt: DataFrame, frequent: bool) -> Broadcast:
    """A bit per counter, 16 MB in all whatever the size of the data."""
    sorted_ = dealt.repartition("range").sortWithinPartitions("range")
    ranges = sorted_.mapInArrow(functools.partial(count_tokens, frequent=frequent), "range int, bits binary").collect()
    bits = np.zeros((COUNTERS // WIDTH, WIDTH // 8), np.uint8)
    for r in ranges:
        bits[r["range"]] = np.frombuffer(r["bits"], np.uint8)
    return dealt.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def marked(bits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    at = tokens & np.uint64(COUNTERS - 1)
    return (bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1


def keys_of(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """Index keys of a shingle set, and whether they are all of its prefix as single tokens."""
    n = len(tokens)
    prefix = n + percent * -n // 100 + 1
    often = marked(frequent, tokens)
    rare = tokens[~often]
    if len(rare) >= prefix:
        return rare[:prefix], True
    tail = tokens[often]
    return np.concatenate([rare, mix(tail[:-1] * PLACE[1] + tail[1:] * PLACE[2])]), False


def index(batches: Iterator[pa.RecordBatch], frequent: Broadcast, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows of key, node and size; the size is negative if the keys are not plain prefix tokens."""
    seen: set[int] = set()
    for batch in batches:
        for part in chunks(batch, "text"):
            keys, nodes, sizes = [], [], []
            for s in shingle_sets(part.column("text"), size):
                if len(s) and (node := node_of(s)) not in seen:
                    seen.add(node)
                    own, plain = keys_of(s, frequent.value, percent)
                    keys.append(own)
                    nodes.append(node)
                    sizes.append(len(s) if plain else -len(s))
            if keys:
                each = [len(k) for k in keys]
                columns = (np.concatenate(keys).view(np.int64), np.repeat(nodes, each), np.repeat(np.array(sizes, np.int32), each))
                yield pa.record_batch([pa.array(c) for c in columns], ["key", "node", "size"])


def pack_sets(batches: Iterator[pa.RecordBatch], needed: Broadcast, size: int) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the needed nodes, and of a few others whose bits coincide with theirs."""
    seen: set[int] = set()
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = [s for s in shingle_sets(part.column("text"), size) if len(s)]
            nodes = np.array([node_of(s) for s in sets], np.int64)
            rows = [k for k in np.flatnonzero(marked(needed.value, nodes.view(np.uint64))) if nodes[k] not in seen]
            rows = list({nodes[k]: k for k in rows}.values())
            seen.update(nodes[rows].tolist())
            yield pa.record_batch({"node": pa.array(nodes[rows]), "tokens": pa.array([packed(sets[k]) for k in rows], pa.binary())})


def packed(tokens: np.ndarray) -> bytes:
    """The upper 48 bits of each token; they tell the tokens of two texts apart."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(tokens: pa.Scalar) -> np.ndarray:
    upper = np.frombuffer(tokens.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(upper, ((0, 0), (2, 0))).view("<u8").reshape(-1)


def keep_similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            s, t = unpacked(x), unpacked(y)
            both = len(np.intersect1d(s, t, assume_unique=True))
            kept.append(100 * both >= percent * (len(s) + len(t) - both))
        yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """Columns id_col, n_shingles and component_id for every row of docs.

    Two texts are linked when their sets of `size`-word shingles have a Jaccard
    similarity of at least `percent` / 100 (above one half); component_id is
    the smallest id that links lead to. Words are split at white space, A-Z
    count as a-z. A text with fewer words is one shingle. A null or empty text
    has none and is linked with nothing. Rows that repeat an id are kept, and a
    null id never names a group that has another one. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = ", ".join(f"{c} bigint" for c in ["doc_id", "n_shingles", "node", *SKETCH])
    members = saved(docs.mapInArrow(functools.partial(describe, size=size), described))
    frequent = bitmap(docs.mapInArrow(functools.partial(deal_tokens, size=size), "range int, tokens binary"), True)
    keys = docs.mapInArrow(functools.partial(index, frequent=frequent, size=size, percent=percent), "key bigint, node bigint, size int")
    shared = saved(keys.withColumn("rows", F.count("*").over(W.partitionBy("key"))).where("rows > 1").distinct())

    near = similar_pairs(docs, strongest_partners(shared, shared.select("node", F.col("node").alias("root")).distinct(), percent), size, percent)
    roots = connected_components(near)
    rest = similar_pairs(docs, strongest_partners(shared, roots, percent), size, percent)
    near = near.union(rest)
    roots = connected_components(near)
    near = near.union(similar_pairs(docs, pairs_between_groups(shared, members.select("node", *SKETCH), roots, percent), size, percent))
    roots = connected_components(near)

    grouped = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def strongest_partners(shared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """For each node the one it shares most keys with, among a few of another group that stand for each key."""
    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    one = F.struct(F.col("node").alias("partner"), F.col("root").alias("group"), F.col("size").alias("length"))
    some = placed.groupBy("key").agg(F.array_distinct(F.array(*[F.min_by(one, F.xxhash64("node", F.lit(k))) for k in range(HUBS)])).alias("hubs"))
    met = placed.join(some, "key").select("node", "root", "size", F.explode("hubs").alias("hub")).where("root <> hub.group")
    counted = met.groupBy("node", "size", "hub").agg(F.count("*").alias("keys"))
    counted = counted.where(enough_keys(F.col("keys"), F.col("size"), F.col("hub.length"), percent))
    best = counted.groupBy("node").agg(F.max(F.struct("keys", "hub.partner")).alias("best"))
    return best.select(F.col("node").alias("a"), F.col("best.partner").alias("b"))


def ranked_keys(shared: DataFrame) -> DataFrame:
    """shared with left: how many keys of a node are not rarer than this one, itself included.

    If two nodes have k keys in common, the rarest of these has at least k
    left in both; so similar nodes need to meet only where enough are left.
    """
    order = W.partitionBy("node").orderBy(F.desc("rows"), F.desc("key"))
    return shared.select("key", "node", "size", F.row_number().over(order).alias("left"))


def pairs_between_groups(shared: DataFrame, sketches: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar and that no links connect yet.

    Within a key, the nodes outside its first group meet all nodes of other
    groups whose sketches don't rule them out; members of one group never meet
    each other.
    """
    sketches = sketches.where("node is not null").dropDuplicates(["node"])
    placed = saved(ranked_keys(shared).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    mixed = placed.groupBy("key").agg(F.min("root").alias("main"), F.max("root").alias("last"), F.max("size").alias("longest")).where("main < last")
    least = (2 * percent - 100) * F.abs("size") / 100 - 1  # what enough_keys asks for at any size of a partner
    placed = placed.join(mixed, "key").where((F.col("longest") > 0) | (F.col("left") >= least))
    placed = saved(placed.join(sketches, "node"))
    side = lambda node, size, left, root, odd: [
        F.col("node").alias(node), F.col("size").alias(size), F.col("left").alias(left), F.col("root").alias(root),
        *[F.col(c).alias(f"{odd}{c}") for c in SKETCH],
    ]
    x = placed.where("root <> main").select("key", *side("a", "m", "la", "ra", "a_"))
    y = placed.select("key", "main", *side("b", "n", "lb", "rb", "b_"))
    m, n = F.abs("m"), F.abs("n")
    apart = functools.reduce(Column.__add__, [F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in SKETCH])
    similar = (100 * F.least(m, n) >= percent * F.greatest(m, n)) & ((100 + percent) * apart <= (100 - percent) * (m + n))
    reachable = (F.col("m") > 0) | (F.col("n") > 0) | enough_keys(F.least("la", "lb"), F.col("m"), F.col("n"), percent)
    meet = x.join(y, "key").where("ra <> rb and (rb = main or a < b)").where(reachable & similar)
    pairs = meet.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count("*").alias("keys"), F.min(F.least("m", "n")).alias("less"), F.max(F.greatest("m", "n")).alias("more")
    )
    return pairs.where((F.col("more") < 0) | enough_keys(F.col("keys"), F.col("less"), F.col("more"), percent)).select("a", "b")


def enough_keys(keys: Column, m: Column, n: Column, percent: int) -> Column:
    """Whether sets of sizes m and n that share so many keys can be similar.

    Similar sets have at least `both` tokens in common. What lies behind a
    prefix adds percent/100 of its set at most. A negative size says that a set
    is indexed as a whole; of two such sets, each token that only one has parts
    one pair of neighbours at most.
    """
    total = F.abs(m) + F.abs(n)
    both = F.ceil(percent * total / (100 + percent))
    return keys >= F.when((m < 0) & (n < 0), 3 * both - total - 1).otherwise(both - F.ceil(percent * F.greatest(m, n) / 100) + 1)


def similar_pairs(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs of nodes whose whole shingle sets are similar enough."""
    pairs = saved(pairs)
    needed = bitmap(pairs.select(F.explode(F.array("a", "b")).alias("node")).mapInArrow(deal_nodes, "range int, tokens binary"), False)
    sets = docs.mapInArrow(functools.partial(pack_sets, needed=needed, size=size), "node bigint, tokens binary")
    x = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    both = pairs.join(x, "a").join(y, "b")
    return saved(both.mapInArrow(functools.partial(keep_similar, percent=percent), "a bigint, b bigint"))
