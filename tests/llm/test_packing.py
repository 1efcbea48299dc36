"""Packed sequences hold every word once, within their limits."""

import random
from collections import Counter, defaultdict

from retailstar.llm.packing import pack_documents

SCHEMA = "doc_id bigint, text string, source string"


def test_every_word_once_without_conflicts(spark):
    draw = random.Random(3)
    rows = [(k, " ".join([f"w{draw.randrange(50)}"] * draw.randrange(1, 60)), draw.choice(["a", "a", "b", None])) for k in range(400)]
    rows += [(1000, None, "a"), (1001, "  \n ", "b"), (1002, "one " * 250, "a"), (1003, "Same text", "b"), (1004, "same  text", "c"), (1004, "same  text", "c")]
    df = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", cluster int")
    packed = pack_documents(df, capacity=100, per_source=3).collect()
    words = {i: len((t or "").split()) for i, t, _ in rows}
    text = {i: " ".join((t or "").lower().split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    total, bins = Counter(), defaultdict(list)
    for r in packed:
        total[r["doc_id"]] += r["length"]
        bins[r["bin_id"]].append(r)
    assert total == Counter({i: n * (2 if i == 1004 else 1) for i, n in words.items() if n})
    for pieces in bins.values():
        pieces.sort(key=lambda r: r["position"])
        assert [r["position"] for r in pieces] == [sum(r["length"] for r in pieces[:k]) for k in range(len(pieces))]
        assert sum(r["length"] for r in pieces) <= 100
        assert len({text[r["doc_id"]] for r in pieces}) == len(pieces)
        assert max(Counter(source[r["doc_id"]] for r in pieces).values()) <= 3
    assert sum(r["length"] for r in packed) / (100 * len(bins)) > 0.9


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []
