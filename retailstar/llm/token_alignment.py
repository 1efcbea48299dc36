"""How the tokens of two tokenizers match on the same texts.

Both token sequences are held as arrays of the byte offsets where tokens end.
Where the tokenizers agree, the arrays are equal at a fixed shift of their
indices. Probes of doubling length compare them at that shift and so jump over
whole runs of one-to-one tokens. Where they differ, the tokens up to the next
common end are worked out one by one, which gives the next shift. Long arrays
are cut at common ends into many lanes that advance together.

Every pair of overlapping tokens is a link. Links are counted over all
documents by token pair, so each document can tell its usual links from rare
ones.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.bpe import WORDS
from retailstar.llm.storage import saved
from retailstar.llm.words import spans

#: Tokens of the first tokenizer in a lane, at least.
LANE = 64
#: Bytes of text whose tokens are held at once, and whose token pairs are looked up together.
CHUNK_BYTES = 1_000_000

CHUNKS = (
    "chunk bigint, docs array<struct<id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,pairs:int>>,"
    "pairs array<bigint>, held array<int>, which array<int>, times array<int>"
)


class Tokenizers:
    """Both tokenizers, with the bytes that each token stands for."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=WORDS.pattern, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.spelled_a = [b""] * (1 + max(known.values()))
        for token, rank in known.items():
            self.spelled_a[rank] = token
        self.spelled_b = [self.piece(k) for k in range(self.b.vocab_size())]
        self.size_a, self.size_b = (np.array([len(t) for t in s], np.int64) for s in (self.spelled_a, self.spelled_b))

    def piece(self, k: int) -> bytes:
        text = self.b.id_to_piece(k)
        return bytes([int(text[3:-1], 16)]) if self.b.is_byte(k) else text.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and the text; none if either doesn't give it back."""
        none = np.zeros(0, np.int32)
        if not text:
            return none, none
        whole = (" " + text).encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        same = b"".join([self.spelled_a[i] for i in a]) == whole and b"".join([self.spelled_b[i] for i in b]) == whole
        return (np.array(a, np.int32), np.array(b, np.int32)) if same else (none, none)


@functools.lru_cache(maxsize=1)
def tokenizers(ranks: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(ranks, pieces)


def to_common_end(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Advance each i and j in place to tokens that end together; yields all pairs of indices passed, these included."""
    moving = np.arange(len(i))
    while len(moving):
        x, y = i[moving], j[moving]
        yield x, y
        end_a, end_b = a[x], b[y]
        i[moving] += end_a < end_b
        j[moving] += end_a > end_b
        moving = moving[end_a != end_b]


def links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of every two tokens that overlap, in order.

    a and b hold the ends of the tokens of the same text, so their last values are equal.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.full(len(a) + len(b), -1)
    i = np.arange(0, len(a), LANE)[1:] - 1
    j = np.searchsorted(b, a[i])
    for _ in to_common_end(a, b, i, j):
        pass
    i, kept = np.unique(np.append(-1, i), return_index=True)
    j = np.append(-1, j)[kept] + 1
    i += 1
    stop = np.append(i[1:], len(a))
    # Beyond their ends the arrays differ, so that no run leaves them.
    far_a, far_b = np.append(a, -1), np.append(b, -2)
    while len(i):
        left = i < stop
        i, j, stop = i[left], j[left], stop[left]
        run, going, length = np.zeros(len(i), np.int64), np.arange(len(i)), 4
        while len(going):
            ahead = run[going][:, None] + np.arange(length)
            x, y = i[going][:, None] + ahead, j[going][:, None] + ahead
            same = far_a[np.minimum(x, len(a))] == far_b[np.minimum(y, len(b))]
            run[going] += np.where(same.all(1), length, same.argmin(1))
            going, length = going[same.all(1) & (i[going] + run[going] < stop[going])], length * 2
        run = np.minimum(run, stop - i)
        x = np.repeat(i + run - np.cumsum(run), run) + np.arange(run.sum())
        place[x + np.repeat(j - i, run) + x] = x
        i, j = i + run, j + run
        open_ = i < stop
        x, y = i[open_], j[open_]
        for at_a, at_b in to_common_end(a, b, x, y):
            place[at_a + at_b] = at_a
        i[open_], j[open_] = x + 1, y + 1
    at = np.flatnonzero(place >= 0)
    return place[at], at - place[at]


@functools.lru_cache(maxsize=2)
def decimals(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers below count, one row each with room for a mark, and how many there are."""
    width = len(str(count))
    text = np.array([str(k).ljust(width + 1, "\0").encode() for k in range(count)], f"S{width + 1}")
    digits = np.frombuffer(text.tobytes(), np.uint8).reshape(count, width + 1)
    return digits, (digits > 0).sum(1)


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups as text, a1,a2|b1;a3|b2; and so on, and where the text of each token of b ends in it."""
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    at_a = np.arange(len(ids_a)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]
    at_b = np.arange(len(ids_b)) + np.flatnonzero(last_a)[group_b] + 1
    ids, mark = np.zeros(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = ids_a, ids_b
    mark[at_a[last_a]], mark[at_b[last_b]] = ord("|"), ord(";")
    table, sizes = decimals(1 << int(ids.max(initial=0)).bit_length())
    text, size = table[ids], sizes[ids]
    text[np.arange(len(ids)), size] = mark
    return text[text > 0], np.cumsum(size + 1)[at_b]


def align_chunk(both: Tokenizers, texts: list[str]) -> dict[str, object]:
    """Groups and links of some texts, and their token pairs: which each text holds, and how often."""
    encoded = [both.encode(t) for t in texts]
    ids_a, ids_b = (np.concatenate([e[k] for e in encoded]).astype(np.int64) for k in (0, 1))
    until_a, until_b = (np.cumsum([0] + [len(e[k]) for e in encoded]) for k in (0, 1))
    end_a, end_b = np.cumsum(both.size_a[ids_a]), np.cumsum(both.size_b[ids_b])
    i, j = links(end_a, end_b)
    last = end_a[i] == end_b[j]
    last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    last_a[i[last]] = last_b[j[last]] = True
    text, ends = written_groups(ids_a, ids_b, last_a, last_b)
    cuts = np.append(0, ends)[until_b]
    digests = [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
    pairs, pair = np.unique(ids_a[i] << 32 | ids_b[j], return_inverse=True)
    doc = np.searchsorted(until_a, i, "right") - 1
    own, times = np.unique(doc * len(pairs) + pair, return_counts=True)
    whose, which = np.divmod(own, max(len(pairs), 1))
    count = lambda x: np.bincount(x, minlength=len(texts))
    return {
        "n_a": np.diff(until_a), "n_b": np.diff(until_b), "n_groups": count(doc[last]), "n_links": count(doc), "groups_sha256": digests,
        "pairs_of": count(whose), "pairs": pairs, "held": np.bincount(which, minlength=len(pairs)), "which": which, "times": times,
    }


def align(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    both = tokenizers(*files)
    kind = {"docs": pa.int64(), "pairs": pa.int64(), "held": pa.int32(), "which": pa.int32(), "times": pa.int32()}
    for batch in batches:
        for first, rows in spans(batch.column("text"), CHUNK_BYTES):
            part = batch.slice(first, rows)
            found = align_chunk(both, [t or "" for t in part.column("text").to_pylist()])
            names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs_of"]
            docs = pa.StructArray.from_arrays(
                [part.column("id"), *[pa.array(found[c], pa.string() if c == "groups_sha256" else pa.int32() if c == "pairs_of" else pa.int64()) for c in names]],
                ["id", *names[:-1], "pairs"],
            )
            row = {"chunk": pa.array([uuid.uuid4().int >> 65]), "docs": pa.ListArray.from_arrays([0, rows], docs)}
            yield pa.record_batch(row | {c: pa.ListArray.from_arrays([0, len(found[c])], pa.array(found[c], kind[c])) for c in ("pairs", "held", "which", "times")})


def sum_counts(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """Per document of a chunk, the links whose pair is the most common one of its first token, and the counts of all links."""
    docs, which, times = (chunk.column(c).combine_chunks()[0].values for c in ("docs", "which", "times"))
    which, times = which.to_numpy(), times.to_numpy()
    order = np.argsort(known.column("at").to_numpy())
    count, best = (known.column(c).to_numpy()[order] for c in ("count", "best"))
    doc = np.repeat(np.arange(len(docs)), docs.field("pairs").to_numpy())
    total = np.zeros((2, len(docs)), np.int64)
    np.add.at(total[0], doc, times * best[which])
    np.add.at(total[1], doc, times * count[which])
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    return pa.table([*[docs.field(c) for c in names], pa.array(total[0]), pa.array(total[1])], [*names, "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, ranks_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (ranks_file) and of a sentencepiece model (pieces_file) match in each text.

    Columns id_col; n_a and n_b, the tokens of either; n_groups, the smallest
    runs of tokens that cover the same bytes; n_links, the overlapping pairs;
    n_best, those links whose pair occurs in more documents, or as many, as any
    other pair of its first token; count_sum, the documents that hold each
    link's pair, summed; groups_sha256, a digest of the ids group by group.
    Both tokenizers see the text after one space; strings of special tokens
    are plain text. A null or empty text, and one that a tokenizer would not
    give back, has no tokens: zeros and an empty digest. Rows count as
    documents, also those that repeat an id or lack one.
    """
    files = []
    for path in (ranks_file, pieces_file):
        with open(path, "rb") as f:
            files.append(f.read())
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    chunks = saved(rows.mapInArrow(functools.partial(align, files=tuple(files)), CHUNKS))
    held = chunks.select(F.explode(F.arrays_zip("pairs", "held")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("count"))
    held = saved(held.withColumn("first", F.shiftright("pair", 32)))
    most = held.groupBy("first").agg(F.max("count").alias("most"))
    held = held.join(most, "first").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    asked = chunks.select("chunk", F.posexplode("pairs").alias("at", "pair")).join(held, "pair").select(F.col("chunk").alias("of"), "at", "count", "best")
    # Cogrouping hands over one chunk at a time, so memory doesn't grow with the chunks that a task gets.
    sums = chunks.select("chunk", "docs", "which", "times").groupBy("chunk").cogroup(asked.groupBy("of")).applyInArrow(
        sum_counts, "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    )
    return sums.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
