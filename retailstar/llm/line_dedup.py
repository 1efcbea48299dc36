"""Removes passages that repeat earlier text, wherever in a line they begin or end.

A passage repeats earlier text when each of its windows of min_words words does.
Every window is represented by one place in it, the short run of words with
the smallest hash (winnowing). Neighbouring windows mostly share that place, so a
text falls into stretches of windows with one representative each, and equal
windows always have equal representatives, wherever their texts begin.

Stretches with a repeated representative are matched whole, which settles most
copies with one row per stretch. Where the words around a representative differ,
the match may still reach part of the way to either side; there, the first
stretch of each wording is looked up window by window. Only first places are
looked up, so no pair of texts is ever compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import saved

#: The low half of a 64-bit number.
LOW = (1 << 32) - 1
#: So many bits mark the texts that lose something, in rows of ROW_BITS each: 16 MB in all at any size of the data.
BITS, ROW_BITS = 1 << 27, 1 << 15
#: What \s matches.
SPACE = " \t\n\x0b\f\r"


def over_neighbours(rows: DataFrame, name: str, size: int, combine: Callable[..., Column]) -> DataFrame:
    """rows with each element of array `name` replaced by `combine` of it and the size - 1 after it.

    The last size - 1 elements go. Short runs are combined first and then joined
    to long ones, each in a column of its own, so that it is computed once.
    """
    step = math.isqrt(size)
    for places in (range(step), sorted({*range(0, size - step, step), size - step})):
        if places[-1]:
            begins = F.slice(name, 1, F.greatest(F.size(name) - places[-1], F.lit(0)))
            rows = rows.withColumn(name, F.transform(begins, lambda _, i: combine(*[F.get(F.col(name), i + k) for k in places])))
    return rows


def with_grams(docs: DataFrame, size: int) -> DataFrame:
    """docs with grams, the hashes of all runs of `size` words, in place of text."""
    words = F.split(F.btrim("text", F.lit(SPACE)), r"\s+")
    hashed = docs.withColumn("grams", F.transform(words, lambda w: F.xxhash64(w))).drop("text")
    return over_neighbours(hashed, "grams", size, F.xxhash64)


def window_hash(at: Column, min_words: int, size: int) -> Column:
    """A hash of the window that begins at word `at`, from grams that cover it."""
    last = min_words - size
    return F.xxhash64(*[F.get("grams", at + k) for k in sorted({*range(0, last, size), last})])


def spread(name: str) -> Column:
    """Each element of an array, as column one.

    A plain explode adds a filter on the array's size, which the optimizer moves
    below the steps that compute the array and so repeats all of them.
    """
    return F.explode_outer(name).alias("one")


def stretches(docs: DataFrame, min_words: int, size: int) -> DataFrame:
    """The stretches of each text: windows that begin at words at to at + count - 1 and share a representative.

    mark is the gram of the representative, whole a hash of all words in the windows.
    """
    long = docs.where(F.length(F.btrim("text", F.lit(SPACE))) >= 2 * min_words - 1)
    placed = F.transform("grams", lambda h, i: h.bitwiseAND(F.lit(~LOW)).bitwiseOR(i.cast("bigint")))
    lowest = over_neighbours(with_grams(long, size).withColumn("lowest", placed), "lowest", min_words - size + 1, F.least)
    every = F.when(F.size("lowest") > 0, F.sequence(F.lit(0), F.size("lowest") - 1))
    new = lambda i: ~F.get("lowest", i).eqNullSafe(F.get("lowest", i - 1))
    begun = lowest.withColumn("begins", F.filter(every, new))

    def stretch(at: Column, k: Column) -> Column:
        count = F.coalesce(F.get("begins", k + 1), F.size("lowest")) - at
        mark = F.get("grams", F.get("lowest", at).bitwiseAND(F.lit(LOW)).cast("int"))
        ends = [window_hash(x, min_words, size) for x in (at, at + count - 1)]
        return F.struct(at.alias("at"), count.alias("count"), mark.alias("mark"), F.xxhash64(count, *ends).alias("whole"))

    found = begun.select("key", "doc_id", F.transform("begins", stretch).alias("found"))
    return found.select("key", "doc_id", spread("found")).select("key", "doc_id", "one.*").where("at is not null")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of words, from at up to end, in texts (column key) that repeat earlier ones; they may overlap."""
    place = F.struct("doc_id", "key", "at")
    size = math.isqrt(min_words)
    marks = saved(stretches(docs, min_words, size))
    shared = marks.groupBy("mark").agg(F.count("*").alias("rows"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    shared = saved(shared.where("rows > 1").select("mark", F.expr("low < high").alias("varied")))
    met = saved(marks.join(shared, "mark").drop("mark"))
    first = saved(met.groupBy("whole", "count", "varied").agg(F.min(place).alias("first"), F.count("*").alias("rows")))
    copies = met.join(first.where("rows > 1").select("whole", "first"), "whole").where(place > F.col("first"))
    copies = copies.select("key", "at", (F.col("at") + F.col("count") + min_words - 1).alias("end"))

    varied = first.where("varied").groupBy("first.key").agg(F.collect_list(F.struct("first.at", "count")).alias("parts"))
    near = with_grams(docs.join(varied, "key"), size)
    window = lambda i: F.struct(window_hash(i, min_words, size).alias("window"), i.alias("at"))
    each = F.transform("parts", lambda x: F.transform(F.sequence(x["at"], x["at"] + x["count"] - 1), window))
    near = near.select("key", "doc_id", F.flatten(each).alias("windows"))
    windows = saved(near.select("key", "doc_id", spread("windows")).select("key", "doc_id", "one.*").where("at is not null"))
    seen = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = windows.join(saved(seen.select("window", "first")), "window").where(place > F.col("first"))
    return copies.union(later.select("key", "at", F.col("at") + min_words))


def kept_parts(docs: DataFrame, min_words: int) -> DataFrame:
    """For texts (column key) that repeat earlier ones, what stays: first words and ends of its parts.

    The end of the last part is left out, as it is the end of the text.
    """
    runs = repeated_runs(docs, min_words).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("at", "end"))).alias("runs"))
    # Runs that overlap or touch make up one. Of two runs, the one that begins later also ends later.
    begins = F.filter("runs", lambda x, i: (i == 0) | (x["at"] > F.get("runs", i - 1)["end"]))
    ends = F.filter("runs", lambda x, i: (i == F.size("runs") - 1) | (x["end"] < F.get("runs", i + 1)["at"]))
    after = F.concat(F.array(F.lit(0)), F.transform(ends, lambda x: x["end"]))
    return saved(runs.select("key", after.alias("begins"), F.transform(begins, lambda x: x["at"]).alias("ends")))


def with_changed(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """rows with changed: true if row_key is a key of `parts`, and for a few others by chance."""
    place = lambda key: F.pmod(key, F.lit(BITS))
    row = lambda key: F.shiftright(place(key), ROW_BITS.bit_length() - 1)
    bit = lambda key: place(key).bitwiseAND(F.lit(ROW_BITS - 1))
    marks = saved(parts.groupBy(row("key").alias("mark_row")).agg(F.bitmap_construct_agg(bit(F.col("key"))).alias("marks")))
    at = bit("row_key").cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(marks), row("row_key") == F.col("mark_row"), "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7))) == 1, F.lit(False)).alias("changed"))


def deduplicate_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """docs with every run of at least `min_words` words deleted that repeats earlier text.

    docs has columns doc_id and text; all columns and rows stay, only texts get
    shorter, down to empty. Earlier means a smaller doc_id, or further up in the
    same text. Words are parted by white space, whose kind and amount don't
    matter; a run goes with the white space after it. Null texts stay null. Rows
    with equal doc_id and text count as one and come out alike; a null doc_id
    counts as the smallest.
    """
    key = F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text"))
    parts = kept_parts(docs.select(key.alias("key"), F.col("doc_id").cast("bigint"), F.col("text").cast("string")), min_words)
    # Only texts that lose something are shuffled to where their parts are.
    rows = with_changed(docs.select(F.struct("*").alias("row"), key.alias("row_key")), parts)
    joined = rows.where("changed").join(parts.select(F.struct("*").alias("kept")), F.col("row_key") == F.col("kept.key"), "left")
    words = F.when(F.col("kept").isNotNull(), F.regexp_extract_all(F.col("row.text"), F.lit(r"\s*\S+\s*"), F.lit(0)))
    joined = joined.withColumn("words", words)
    ends = F.concat("kept.ends", F.array(F.size("words")))
    left = F.flatten(F.zip_with("kept.begins", ends, lambda a, b: F.slice("words", a + 1, b - a)))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join(left, ""))
    cut = joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
    return cut.union(rows.where("not changed").select("row.*"))
