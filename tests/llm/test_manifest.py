"""The dataset manifest against a plain tree built row by row."""

import hashlib

from pyspark.sql import functions as F

from retailstar.llm.manifest import dataset_manifest, digest_of, folded_root, siblings

SCHEMA = "doc_id bigint, source string, text string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """Root, and for each node the siblings on its way up."""
    beside, under = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for r in runs:
            for k in range(r, min(r + fanout, len(nodes))):
                for leaf in under[k]:
                    beside[leaf] += "".join(n for j, n in enumerate(nodes[r : r + fanout], r) if j != k)
        under = [sum(under[r : r + fanout], []) for r in runs]
        nodes = [H(*nodes[r : r + fanout]) for r in runs]
    return nodes[0], beside


def plain_manifest(rows, fanout=3):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(r[1], []).append((r[0], H(*map(field, r))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[n]], fanout) for n in names]
    root, above = plain_tree([t[0] for t in trees], fanout)
    return sorted(
        (doc, leaf, subroot, root, under + up)
        for name, (subroot, beside), up in zip(names, trees, above, strict=True)
        for (doc, leaf), under in zip(groups[name], beside, strict=True)
    )


def manifest(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", path string, root int")
    df = df.withColumn("own", digest_of(*map(F.col, ["doc_id", "source", "text"])))
    return dataset_manifest(df, "source", "doc_id", "own", ["doc_id", "text"], **options)


def test_equals_a_plain_tree(spark):
    sizes = {"big": 100, "é": 28, "Z": 27, "": 10, None: 9, "two": 2, "one": 1} | {f"s{k}": 1 + k % 4 for k in range(12)}
    rows = [(len(sizes) * k + n, s, None if k % 7 == 3 else f"text\n{k}" * k) for n, s in enumerate(sizes) for k in range(sizes[s])]
    for levels in (1, 2, 7):
        found = manifest(spark, rows, levels=levels).withColumn("beside", siblings(F.col("path")))
        found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("path")))
        got = [tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", "beside", "folded").collect()]
        assert sorted(r[:5] for r in got) == plain_manifest(rows)
        assert all(r[5] == r[3] for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    found = manifest(spark, [(k, "s", f"a\n{k}") for k in range(20)])
    changed = digest_of(F.col("doc_id"), F.lit("s"), F.replace("text", F.lit("\n"), F.lit("")))
    assert found.where(folded_root(changed, F.col("path")) == F.col("root")).count() == 0


def test_odd_rows(spark):
    assert manifest(spark, []).collect() == []
    (only,) = manifest(spark, [(None, None, None)]).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == H("---") and only["path"] == []
    twice = manifest(spark, [(1, "s", "a"), (1, "s", "a"), (1, "s", "b"), (None, "s", "c" * 100_000)]).collect()
    assert len(twice) == 4 and len({r["root"] for r in twice}) == 1
