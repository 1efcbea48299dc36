"""Toxicity scores from a small recurrent network over windows of words.

A word enters the network as the sum of learned vectors for the word and for
all its runs of two to four characters, without punctuation around it, so that
a known word is recognised in any form or compound. Long words, as in languages
without spaces, enter in several steps. A gated
recurrent unit reads each window in both directions, attention pools its
states, and a logistic unit scores the pooled state. Windows overlap by a
quarter and cover the whole text; the highest window score is the text's score.

Training is numpy on the driver, over a bounded sample of labelled texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.words import BYTE_CODE, STEP, mix, slices, utf8, word_hashes, word_spans

WINDOW, STRIDE = 64, 48
#: Learned vectors: how many (words and character runs share them by hash) and how long.
ROWS, DEPTH, STATES = 1 << 17, 8, 8
#: Sizes of the character runs, which follow each other; how many characters one step takes, and how far the next one is.
RUNS, LONGEST, ADVANCE = (2, 3, 4), 16, 8
PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

Model = dict[str, np.ndarray]


class Features(NamedTuple):
    """Vector numbers of all steps in a row, and where those of each step begin (with the end at last)."""

    rows: np.ndarray
    begins: np.ndarray

    def of(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector numbers of the given steps, and how many each has."""
        sizes = self.begins[steps + 1] - self.begins[steps]
        return self.rows[ranges(self.begins[steps], sizes)], sizes


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def word_features(texts: pa.Array) -> tuple[Features, np.ndarray]:
    """What describes each step, and the index of each text's first step (with the total at last)."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    starts, ends = stripped(data, starts, ends)
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    codes, tails = BYTE_CODE[data[heads]], np.append(heads[1:], len(data))
    wide = tails - heads > 1
    codes[wide] = word_hashes(data, heads[wide], tails[wide])
    low, high = np.searchsorted(heads, starts), np.searchsorted(heads, ends)
    each = 1 + np.maximum(0, -(-(high - low - LONGEST) // ADVANCE))
    at = np.repeat(low, each) + ranges(np.zeros_like(each), each) * ADVANCE
    end = np.repeat(high, each)
    # A run belongs to the steps in which it begins, so none is lost between them.
    counts = [np.clip(np.minimum(at + LONGEST, end - size + 1) - at, 0, None) for size in RUNS]
    begins = np.concatenate([[0], np.cumsum(1 + sum(counts))])
    rows = np.empty(begins[-1], np.int32)
    slot = lambda hashed: (mix(hashed) & np.uint64(ROWS - 1)).astype(np.int32)
    rows[begins[:-1]] = np.repeat(slot(word_hashes(data, starts, ends)), each)
    place, total = begins[:-1] + 1, codes.copy()
    for size, count in zip(RUNS, counts, strict=True):
        total = total[:-1] * STEP + codes[size - 1 :] if len(total) else total
        rows[ranges(place, count)] = slot(total + np.uint64(size))[ranges(at, count)]
        place = place + count
    return Features(rows, begins), np.concatenate([[0], np.cumsum(each)])[first]


def joined_features(texts: pa.Array) -> tuple[Features, np.ndarray]:
    """word_features of many texts, worked out part by part to save memory."""
    parts = [word_features(part) for part in slices(texts, 500_000)]
    rows = np.concatenate([f.rows for f, _ in parts])
    join = lambda ends: np.concatenate([[0], *[e[1:] + before for e, before in zip(ends, np.cumsum([0] + [e[-1] for e in ends]), strict=False)]])
    return Features(rows, join([f.begins for f, _ in parts])), join([first for _, first in parts])


def stripped(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word borders without the ASCII punctuation around; a word of nothing else stays."""
    kept = np.flatnonzero(~PUNCTUATION[data])
    a, b = np.searchsorted(kept, starts), np.searchsorted(kept, ends)
    some = b > a
    starts, ends = starts.copy(), ends.copy()
    starts[some], ends[some] = kept[a[some]], kept[b[some] - 1] + 1
    return starts, ends


def windows_of(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and text number of every window; a text without words has none."""
    words = np.diff(first)
    each = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(words)), each)
    k = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    return first[text] + k * STRIDE, np.minimum(WINDOW, words[text] - k * STRIDE), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def recur(given: np.ndarray, live: np.ndarray, u: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of a gated recurrent unit for each step of `given`; where a window has ended, the state stays."""
    steps, n = live.shape
    full = live.all(1)
    h, out, kept = np.zeros((n, STATES), np.float32), np.empty((steps, n, STATES), np.float32), []
    for t in range(steps):
        own = h @ u
        gates = sigmoid(given[t, :, : 2 * STATES] + own[:, : 2 * STATES])
        z, r = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(given[t, :, 2 * STATES :] + r * own[:, 2 * STATES :])
        m = live[t, :, None]
        if keep:
            kept.append((h, own[:, 2 * STATES :], z, r, new, m))
        h = new + z * (h - new) if full[t] else np.where(m, new + z * (h - new), h)
        out[t] = h
    return out, kept


def recur_back(slope: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and of u, from those of the states."""
    to_given = np.zeros((len(kept), slope.shape[1], 3 * STATES), np.float32)
    to_u, later = np.zeros_like(u), np.zeros_like(slope[0])
    for t in range(len(kept) - 1, -1, -1):
        h, own, z, r, new, m = kept[t]
        g = later + slope[t]
        to_new = np.where(m, g * (1 - z) * (1 - new**2), 0)
        to_z = np.where(m, g * (h - new) * z * (1 - z), 0)
        to_r = to_new * own * r * (1 - r)
        to_given[t] = np.concatenate([to_z, to_r, to_new], 1)
        to_own = np.concatenate([to_z, to_r, to_new * r], 1)
        to_u += h.T @ to_own
        later = to_own @ u.T + np.where(m, g * z, g)
    return to_given, to_u


def forward(model: Model, given: np.ndarray, live: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Logit of each window. given: the gates' inputs per step and window, of both directions."""
    half = 3 * STATES
    ahead, kept_a = recur(given[:, :, :half], live, model["u_ahead"], keep)
    back, kept_b = recur(given[::-1, :, half:], live[::-1], model["u_back"], keep)
    states = np.concatenate([ahead, back[::-1]], 2)
    seen = np.tanh(states @ model["attend"])
    weight = np.where(live, seen @ model["focus"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * states).sum(0)
    return pooled @ model["out"] + model["bias"][0], (states, seen, weight, pooled, kept_a, kept_b)


def slopes(model: Model, error: np.ndarray, kept: tuple) -> tuple[np.ndarray, Model]:
    """Slopes of the gates' inputs and of the model's small arrays, from those of the logits."""
    states, seen, weight, pooled, kept_a, kept_b = kept
    to_pooled = error[:, None] * model["out"]
    to_weight = (states * to_pooled).sum(2)
    to_score = weight * (to_weight - (weight * to_weight).sum(0))
    to_seen = to_score[:, :, None] * model["focus"] * (1 - seen**2)
    to_states = weight[:, :, None] * to_pooled + to_seen @ model["attend"].T
    given_a, u_a = recur_back(to_states[:, :, :STATES], kept_a, model["u_ahead"])
    given_b, u_b = recur_back(to_states[::-1, :, STATES:], kept_b, model["u_back"])
    return np.concatenate([given_a, given_b[::-1]], 2), {
        "u_ahead": u_a,
        "u_back": u_b,
        "attend": np.tensordot(states, to_seen, ([0, 1], [0, 1])),
        "focus": np.tensordot(to_score, seen, ([0, 1], [0, 1])),
        "out": error @ pooled,
        "bias": error.sum(keepdims=True),
    }


def laid_out(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word number of each step of each window, and whether the window has that step."""
    step = np.arange(int(size.max()))[:, None]
    live = step < size
    return np.where(live, start + step, start), live


def vectors_of(model: Model, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each step's vectors; every step has one at least."""
    return np.add.reduceat(model["vectors"][rows], np.cumsum(sizes) - sizes, axis=0)


def score_windows(model: Model, features: Features, start: np.ndarray, size: np.ndarray, block: int = 512) -> np.ndarray:
    """Logits of windows, in order of their start, over the words that `features` describes; one block is held at a time."""
    out = np.zeros(len(start), np.float32)
    for a in range(0, len(start), block):
        at, live = laid_out(start[a : a + block], size[a : a + block])
        first, last = int(start[a]), int((start + size)[a : a + block].max())
        begins = features.begins[first : last + 1]
        given = vectors_of(model, features.rows[begins[0] : begins[-1]], np.diff(begins)) @ model["enter"] + model["level"]
        out[a : a + block] = forward(model, given[at - first], live)[0]
    return out


def highest(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Greatest value per text; minus infinity for a text without windows."""
    out = np.full(n, -np.inf, np.float32)
    np.maximum.at(out, text, values)
    return out


def fit(texts: list[str | None], toxic: list[int], epochs: int = 3, seed: int = 7) -> Model:
    """Train on labelled texts.

    All windows of the texts take part. In the first epoch each window has its
    text's label; later, the windows of a toxic text that look harmless are
    left out, as the toxic part may be elsewhere. The last step places the
    decision at a score of one half.
    With labels of one kind only, every text scores that label; without any, 0.
    """
    draw = np.random.default_rng(seed)
    normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    model = {
        "vectors": np.zeros((ROWS, DEPTH), np.float32),
        "enter": normal(DEPTH, 6 * STATES),
        "level": np.zeros(6 * STATES, np.float32),
        "u_ahead": normal(STATES, 3 * STATES),
        "u_back": normal(STATES, 3 * STATES),
        "attend": normal(2 * STATES, STATES),
        "focus": normal(STATES),
        "out": normal(2 * STATES),
        "bias": np.zeros(1, np.float32),
    }
    label = np.array(toxic, np.float32)
    if len(set(toxic)) < 2:
        model["constant"] = np.array([label[0] if len(label) else 0.0])
        return model
    features, first = joined_features(pa.array(texts, pa.string()))
    start, size, text = windows_of(first)
    seen = {k: np.full_like(v, 1e-6) for k, v in model.items()}

    def descend(name: str, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        seen[name][rows] += slope**2
        model[name][rows] -= 0.08 * slope / np.sqrt(seen[name][rows])

    for epoch in range(epochs):
        rows = np.arange(len(text))
        if epoch:
            logits = score_windows(model, features, start, size)
            best = highest(logits, text, len(texts))[text]
            rows = rows[(label[text] == 0) | (logits > 0) | (logits == best)]
        share = label[text[rows]].mean()
        balance = np.where(label[text] == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        rows = draw.permutation(rows)
        for a in range(0, len(rows), 256):
            w = rows[a : a + 256]
            at, live = laid_out(start[w], size[w])
            met, sizes = features.of(at[live])
            inputs = np.zeros((*at.shape, DEPTH), np.float32)
            inputs[live] = vectors_of(model, met, sizes)
            logits, kept = forward(model, inputs @ model["enter"] + model["level"], live, True)
            error = (sigmoid(logits) - label[text[w]]) * balance[w] / len(w)
            to_given, rest = slopes(model, error, kept)
            to_given *= live[:, :, None]
            to_vector = (to_given @ model["enter"].T)[live]
            order = np.argsort(met, kind="stable")
            begins = np.flatnonzero(np.diff(met[order], prepend=-1))
            used = met[order][begins]
            slope = np.add.reduceat(to_vector[np.repeat(np.arange(len(sizes)), sizes)[order]], begins)
            rest |= {"enter": np.tensordot(inputs, to_given, ([0, 1], [0, 1])), "level": to_given.sum((0, 1))}
            for name, g in rest.items():
                descend(name, g)
            descend("vectors", slope, used)
    top = highest(score_windows(model, features, start, size), text, len(texts))
    top, label = top[np.isfinite(top)], label[np.isfinite(top)]
    order = np.argsort(top)
    wrong = np.concatenate([[0], np.cumsum(np.where(label[order] == 1, 1 / label.sum(), -1 / (len(label) - label.sum())))])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    cut = best[len(best) // 2]
    model["bias"] -= (top[order[max(cut - 1, 0)]] + top[order[min(cut, len(order) - 1)]]) / 2
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> tuple[list[str | None], list[int]]:
    """Texts and labels of at most per_class documents of each label, picked by a hash of their id.

    docs has columns doc_id and text, labels doc_id and toxic (0 or 1; other values are left out).
    """
    order = F.xxhash64("doc_id")
    sides = [labels.where(F.col("toxic") == y).select("doc_id", "toxic").orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    picked = sides[0].union(sides[1]).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def toxicity_score(model: Model, text: Column | str) -> Column:
    """Score from 0 to 1 of a text column; at 0.5 or more the text is more likely toxic than not.

    A null text or one without words scores 0 (unless the model is constant).
    """
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if "constant" in model:
                yield pa.array(np.full(len(texts), float(model["constant"][0])))
                continue
            out = []
            for part in slices(texts, 1_000_000):
                features, first = word_features(part)
                start, size, text = windows_of(first)
                logits = score_windows(model, features, start, size) if len(start) else start
                out.append(sigmoid(highest(logits, text, len(part)).astype(float)))
            yield pa.array(np.concatenate(out) if out else [], pa.float64())

    return F.arrow_udf(score, "double")(text)
