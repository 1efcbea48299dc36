"""Byte-pair encoding and decoding of text columns with a given vocabulary file.

The vocabulary is a tokenizers JSON file with a byte-level BPE model. Texts
are split into words by the usual pattern. The words that a batch brings for
the first time are encoded together: all their symbols lie in one flat array,
each round finds the rank of every neighbouring pair by binary search in the
sorted pair table, and merges the lowest-ranked pair of every word.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.words import slices

#: The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A task forgets its encoded words when it holds this many; they are then encoded again as needed.
REMEMBERED = 200_000
LAST = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves; the others take the letters from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Merge and byte tables read from the text of a vocabulary file."""

    def __init__(self, text: str) -> None:
        file = json.loads(text)
        ids, letters = file["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.of_byte = np.zeros(256, np.int64)
        self.spelled = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.spelled[i] = bytes(letters[c] for c in token)
            if len(token) == 1:
                self.of_byte[letters[token]] = i
        for token, i in self.special.items():
            self.spelled[i] = token.encode()

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each word has."""
        data = "".join(words).encode()
        sizes = np.array([len(w) if w.isascii() else len(w.encode()) for w in words], np.int64)
        out, counts = self.of_byte[np.frombuffer(data, np.uint8)], sizes.copy()
        symbols, word = out, np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = np.full(len(symbols), LAST)
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = (self.pairs[at] == pair) & (word[:-1] == word[1:]) if len(self.pairs) else np.zeros(len(pair), bool)
            ranks[:-1][known] = self.ranks[at[known]]
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, begins)
            each = np.diff(begins, append=len(word))
            lowest = np.repeat(lowest, each)
            if (over := lowest == LAST).any():
                done.append((word[over], symbols[over]))
            left = np.flatnonzero((ranks == lowest) & ~over)
            # In a run of overlapping pairs every other one is merged, from the left.
            run = np.cumsum(np.diff(left, prepend=-2) != 1)
            place = np.arange(len(left)) - np.searchsorted(run, run)
            left = left[place % 2 == 0]
            symbols = symbols.copy()
            symbols[left] = self.merged[ranks[left]]
            stay = ~over
            stay[left + 1] = False
            symbols, word = symbols[stay], word[stay]
        if not done:
            return out, counts
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes texts and remembers the tokens of words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.flat, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)
        for token, i in self.vocabulary.special.items():
            self.number[token] = len(self.number)
            self.flat, self.first = np.append(self.flat, np.int32(i)), np.append(self.first, len(self.flat) + 1)

    def words(self, text: str) -> list[str]:
        special = self.vocabulary.special
        if not any(s in text for s in special):
            return WORDS.findall(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in special else WORDS.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's begin (with the end at last)."""
        if len(self.number) > REMEMBERED:
            self.forget()
        number, words, cuts = self.number, [], [0]
        for text in texts:
            words += self.words(text)
            cuts.append(len(words))
        known = len(number)
        which = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
        if len(number) > known:
            new = list(number)[known:]
            flat, counts = self.vocabulary.encode_words(new)
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
        sizes = self.first[which + 1] - self.first[which]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[which] - ends + sizes, sizes)
        return self.flat[at], np.concatenate([[0], ends])[cuts]


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and hand it to all executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(Vocabulary(f.read()))


def encode(vocabulary: Broadcast, text: Column | str) -> Column:
    """Token ids (array of int) of each whole text; null counts as empty.

    Special tokens' strings inside a text become those tokens; none are added.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            parts = []
            for part in slices(texts, 1_000_000):
                ids, cuts = encoder.encode([t or "" for t in part.to_pylist()])
                parts.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")(text)


def decode(vocabulary: Broadcast, ids: Column | str) -> Column:
    """The text that token ids stand for, special tokens included; null counts as no tokens."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = vocabulary.value.spelled
        for lists in batches:
            yield pa.array(
                [b"".join([spelled[i] for i in x.values.to_numpy()] if x.is_valid else []).decode("utf-8", "replace") for x in lists],
                pa.string(),
            )

    return F.arrow_udf(run, "string")(ids)


def ids_digest(ids: np.ndarray) -> str:
    """SHA-256, in lower-case hexadecimal digits, of token ids as little-endian 32-bit integers."""
    return hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()


def round_trip(vocabulary: Broadcast, text: Column | str) -> Column:
    """struct(n_tokens, ids_sha256, decoded_sha256): digests of each text's token ids and of what they decode to.

    One function does all of it, so that a task needs one Python worker and no ids leave it. Null counts as empty.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, spelled = Encoder(vocabulary.value), vocabulary.value.spelled
        for texts in batches:
            sizes, digests, decoded = [], [], []
            for part in slices(texts, 1_000_000):
                ids, cuts = encoder.encode([t or "" for t in part.to_pylist()])
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    sizes.append(b - a)
                    digests.append(ids_digest(ids[a:b]))
                    whole = b"".join([spelled[i] for i in ids[a:b].tolist()]).decode("utf-8", "replace")
                    decoded.append(hashlib.sha256(whole.encode()).hexdigest())
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(run, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")(text)
