"""Packs documents into training sequences of fixed length, best fit first.

Bins are kept in order of the room they have left. A document looks for the
tightest bin that holds it and moves on to the next tightest as long as the
bin conflicts with it: bins carry one bitmap of the duplicate clusters and one
of the sources that they hold, so that no sequence repeats a text or is filled
by a single source.
"""

from __future__ import annotations

import functools
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import saved

#: Documents are packed in groups of about this many, dealt out by a hash of their id.
GROUP = 4096


def pack_group(docs: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    """Pack documents (columns doc_id, source, cluster, length), the longest first.

    Whole sequences are cut off a document longer than one; the rest is packed.
    """
    docs = docs.sort_values(["length", "doc_id", "cluster", "source"], ascending=[False, True, True, True])
    cluster_bit = {c: k for k, c in enumerate(docs["cluster"].unique())}
    source_bit = {s: k * per_source for k, s in enumerate(docs["source"].fillna("").unique())}
    all_lanes = (1 << per_source) - 1
    clusters: list[int] = []
    sources: list[int] = []
    room: list[tuple[int, int]] = []
    rows: list[tuple[int, int, int, int, int]] = []
    for doc_id, source, cluster, length in zip(docs["doc_id"], docs["source"].fillna(""), docs["cluster"], docs["length"], strict=True):
        text, lanes = 1 << cluster_bit[cluster], source_bit[source]
        start = 0
        while length - start >= capacity:
            rows.append((len(clusters), doc_id, start, capacity, 0))
            clusters.append(text)
            sources.append(0)
            start += capacity
        rest = length - start
        if not rest:
            continue
        at = bisect_left(room, (rest, 0))
        while at < len(room) and (clusters[b := room[at][1]] & text or sources[b] >> lanes & all_lanes == all_lanes):
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(clusters)
            clusters.append(0)
            sources.append(0)
        clusters[b] |= text
        sources[b] |= ((sources[b] >> lanes & all_lanes) << 1 | 1) << lanes
        rows.append((b, doc_id, start, rest, capacity - left))
        if left > rest:
            insort(room, (left - rest, b))
    return pd.DataFrame(rows, columns=["bin", "doc_id", "start", "length", "position"])


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 4) -> DataFrame:
    """Assign every word of every document to a sequence of `capacity` words.

    docs has columns doc_id, text and source; others are ignored. Returns
    bin_id, doc_id, start (first word of the piece in its document), length
    (words) and position (where the piece starts in its sequence). A sequence
    holds no two pieces of texts that are equal up to case and white space, and
    at most `per_source` documents of one source; a null source is one too.
    A null text or one without words takes no room and has no row. A row that
    repeats another is packed again, into another sequence.
    """
    text = F.trim(F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\s+", " "))
    spaced = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), text.alias("text"))
    sized = saved(
        spaced.where("text <> ''").select(
            "doc_id",
            "source",
            F.xxhash64(F.lower("text")).alias("cluster"),
            (F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1).alias("length"),
        )
    )
    groups = max(1, sized.count() // GROUP)
    dealt = sized.groupBy(F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(groups)).alias("deal"))
    pack = functools.partial(pack_group, capacity=capacity, per_source=per_source)

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = pack(rows)
        out.insert(0, "bin_id", out.pop("bin") + (int(key[0]) << 32))
        return out

    return dealt.applyInPandas(packed, "bin_id bigint, doc_id bigint, start bigint, length bigint, position bigint")
