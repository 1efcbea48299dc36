"""Finds credentials in texts: by their form, and by the entropy of character runs.

Three patterns find values assigned to telling names, access key ids and long
hexadecimal strings. Beyond those, a window slides over every long run of
key-like characters; the counts of the characters in it are updated as one
enters and one leaves, and where the Shannon entropy exceeds the bound of the
run's character class, the run is reported, unless an allow-list suppresses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A telling name, an assignment sign and a value (group 2); the value must have six characters.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"
#: Runs of characters that keys and tokens are made of.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes of whole runs, in order of trial, with the bits per character that mark a secret.
CLASSES = (("[0-9]+", None), ("[A-Za-z]+", None), ("[0-9A-Fa-f]+", 3.0), (".*[0-9].*", 3.7))
#: Runs that look random but are no secrets: UUIDs, dates with times, checksums of packages, placeholders.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9]{4}-[0-9]{2}-[0-9]{2}[T_].*|sha(1|256|384|512)-.*"
    r"|.*(?i:example|sample|placeholder|dummy|0123456789|abcdefghij).*"
)
KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<start:int,rank:int,end:int>>"


def spans(text: Column, pattern: str, rank: int, keep: Column | None = None) -> Column:
    """Start, kind and end (code points) of all matches; keep: an array that says which ones count."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(s: Column, x: Column) -> Column:
        begin = s["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + x["size"]).alias("end"))
        return F.struct((begin + x["size"]).alias("at"), F.concat(s["spans"], F.array(span)).alias("spans"))

    every = F.aggregate(sizes, start, step, lambda s: s["spans"])
    if keep is not None:
        every = F.filter(every, lambda x, k: F.get(keep, k))
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast(SPANS))


def random_part(run: Column, bits: Column) -> Column:
    """Whether any window of a run (ASCII) has an entropy of at least `bits` per character."""
    data = run.cast("binary")
    part = lambda at, size: F.substring(data, at, size).cast("string")
    count = lambda window, c: F.length(window) - F.length(F.replace(window, c, F.lit("")))
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def step(s: Column, at: Column) -> Column:
        window = part(F.greatest(F.lit(1), at - WINDOW), F.least(F.lit(WINDOW), at - 1))
        leaves = F.when(at > WINDOW, part(at - WINDOW, F.lit(1)))
        enters = part(at, F.lit(1))
        there = count(window, enters) - F.when(leaves == enters, 1).otherwise(0)
        gone = F.when(leaves.isNull(), 0.0).otherwise(weight(count(window, leaves)) - weight(count(window, leaves) - 1))
        total = s["total"] - gone + weight(there + 1) - weight(there)
        entropy = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        return F.struct(total.alias("total"), (s["high"] | ((at >= WINDOW) & (entropy >= bits))).alias("high"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(False).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.length(run)), start, step, lambda s: s["high"])


def find_secrets(text: Column) -> Column:
    """All secrets of a text in order of their start: array of struct(start, rank, end).

    Positions are code points, end exclusive; rank is the kind's place in KINDS.
    Within a kind no two overlap, and high-entropy runs are only reported where
    no other kind is. A null text has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    values = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)), lambda v: F.length(v) >= 6)
    known = F.concat(spans(text, ASSIGNED, 0, values), spans(text, ACCESS_KEY, 1), spans(text, HEXADECIMAL, 2))

    def suspicious(run: Column) -> Column:
        bits = F.when(run.rlike(f"^({ALLOWED})$"), None)
        for members, bound in CLASSES:
            bits = bits.when(run.rlike(f"^{members}$"), bound)
        return F.when(bits.isNull(), False).otherwise(random_part(run, bits))

    runs = spans(text, CANDIDATE, 3, F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), suspicious))
    free = lambda x: ~F.exists(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return F.array_sort(F.concat(known, F.filter(runs, free)))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """docs (column text) with its secrets in a new last column, secrets, which replaces one of that name."""
    return docs.withColumn("secrets", find_secrets(F.col("text")))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by a mark; overlapping ones share it."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        between = F.substring(text, s["at"] + 1, x["start"] - s["at"])
        added = F.when(x["start"] >= s["at"], F.concat(between, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["out"], added).alias("out"))

    end = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(secrets, start, step, end))
