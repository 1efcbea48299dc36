"""Document fingerprints from the phrases a dictionary compressor would learn.

Each text is parsed from left to right into phrases: the shortest run of words
not seen before in this text (Lempel-Ziv parsing). Texts that would compress well
together share many phrases, so the overlap of their phrase sets measures
likeness without a common vocabulary. Each phrase is hashed into one of 128
slots, and a slot keeps its smallest hash; equal slots estimate the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.llm.words import mix, slices, utf8, word_hashes, word_spans

SLOTS = 128
#: What an unused slot holds; four hexadecimal digits per slot make up a fingerprint.
UNUSED = 0xFFFF
#: Longer words, in bytes, are parsed byte by byte.
LONGEST = 32


def phrases(symbols: list[int]) -> set[int]:
    """The phrases of a text, each as a hash of its symbols."""
    known: set[int] = set()
    add, phrase = known.add, 0
    for symbol in symbols:
        phrase ^= symbol
        if phrase in known:
            phrase = phrase * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
        else:
            add(phrase)
            phrase = 0
    return known


def symbol_spans(starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as symbols, and the bytes of words too long to repeat, as in texts without spaces."""
    each = np.where(ends - starts > LONGEST, ends - starts, 1)
    before = np.concatenate([[0], np.cumsum(each)])
    place = np.arange(before[-1]) - np.repeat(before[:-1], each)
    at, single = np.repeat(starts, each) + place, np.repeat(each == 1, each)
    return at, np.where(single, np.repeat(ends, each), at + 1), before[first]


def fingerprint(known: set[int]) -> str:
    slots = np.full(SLOTS, UNUSED, np.uint16)
    hashed = mix(np.fromiter(known, np.uint64, len(known)))
    slot = (hashed % np.uint64(SLOTS)).astype(np.int64)
    np.minimum.at(slots, slot, ((hashed >> np.uint64(16)) % np.uint64(UNUSED)).astype(np.uint16))
    return slots.astype(">u2").tobytes().hex()


def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        out: list[str] = []
        for part in slices(texts, 1_000_000):
            data, offsets = utf8(part)
            starts, ends, first = symbol_spans(*word_spans(data, offsets))
            symbols = word_hashes(data, starts, ends)
            out += [fingerprint(phrases(symbols[a:b].tolist())) for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.array(out, pa.string())


def phrase_fingerprint(text: Column | str) -> Column:
    """Fingerprint of each text, 512 hexadecimal digits; null counts as empty.

    The whole text counts; A-Z count as a-z, and white space only parts words. Equal texts have equal fingerprints.
    """
    return F.arrow_udf(fingerprints, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of phrases that two fingerprints' texts have in common, from 0 to 1.

    Two texts without words are alike (1); such a text and another one are not (0).
    """
    slots = lambda c: F.regexp_extract_all(c, F.lit("[0-9a-f]{4}"), F.lit(0))
    unused = f"{UNUSED:04x}"
    judged = F.zip_with(
        slots(a), slots(b), lambda x, y: F.when((x == unused) & (y == unused), None).when(x == y, 1.0).otherwise(0.0)
    )
    used = F.filter(judged, lambda x: x.isNotNull())
    return F.when(F.size(used) == 0, 1.0).otherwise(F.aggregate(used, F.lit(0.0), lambda s, x: s + x) / F.size(used))
