"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finalizer of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]
STEP = np.uint64(0x9E3779B97F4A7C15)
PLACE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (with the end at last); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of runs with about `size` bytes of text each; no text is cut."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield first, last - first
        first = last


def slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    return (texts.slice(*span) for span in spans(texts, size))


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    return (batch.slice(*span) for span in spans(batch.column(column), size))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of each text (with the total at last)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    ends = inside[:-1] & (~inside[1:] | begins[1:])
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word: a polynomial of its bytes, scrambled."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), STEP))
    code = BYTE_CODE[data[np.repeat(starts, sizes) + place]]
    return mix(np.add.reduceat(code * powers[place], first))


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of `size` words of each text.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        whole += words[k : len(words) - size + 1 + k] * PLACE[k] if len(whole) else whole
    whole = mix(whole)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            own = np.sort(whole[a : b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            out.append(mix((words[a:b] * PLACE[: b - a]).sum(keepdims=True, dtype=np.uint64) + PLACE[32 + b - a]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
