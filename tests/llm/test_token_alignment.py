"""Token alignment against comparing the byte ranges of all tokens of a text."""

import hashlib
import os
from collections import Counter

import pytest

from retailstar.llm.token_alignment import align_tokenizers

PIECES = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def spelled(folder):
    """Per text, the tokens of both libraries with the bytes each stands for."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    def spell(text):
        found, whole, first, left = a.encode(" " + text, add_special_tokens=False), (" " + text).encode(), [], 0
        for i, token in zip(found.ids, found.tokens, strict=True):  # one letter stands for each byte
            first.append((i, whole[left : left + len(token)]))
            left += len(token)
        return first, [(i, piece(i)) for i in b.encode(text)]

    return spell


def plain(texts, spell):
    rows, held = [], Counter()
    for text in texts:
        a, b = spell(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        ends = [[], []]
        for side, tokens in enumerate((a, b)):
            for _, x in tokens:
                ends[side].append((ends[side][-1] if ends[side] else 0) + len(x))
        groups, links, left = [], [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            inside = [[k for k, e in enumerate(ends[s]) if left < e <= cut] for s in (0, 1)]
            groups.append("|".join(",".join(str(t[k][0]) for k in own) for t, own in zip((a, b), inside, strict=True)))
            for i in inside[0]:
                for j in inside[1]:
                    if max(ends[0][i] - len(a[i][1]), ends[1][j] - len(b[j][1])) < min(ends[0][i], ends[1][j]):
                        links.append((a[i][0], b[j][0]))
            left = cut
        held.update(set(links))
        rows.append((len(a), len(b), groups, links))
    most = {}
    for (i, _), n in held.items():
        most[i] = max(n, most.get(i, 0))
    return [
        (n_a, n_b, len(g), len(x), sum(held[p] == most[p[0]] for p in x), sum(held[p] for p in x), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for n_a, n_b, g, x in rows
    ]


def aligned(spark, folder, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, chunk string, id int")
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", PIECES)]
    return sorted((tuple(r) for r in align_tokenizers(df, *files).collect()), key=lambda r: (r[0] is not None, r))


def test_equals_comparing_byte_ranges(spark, folder, spelled, small):
    odd = [None, "", " ", "\n\n  \t x", "é漢字 \U0001f469‍\U0001f467", "a▁b", "x<|endoftext|>y <s> </s>", "\x00\x01", "aaaa " * 400, "Donaudampfschiff" * 60]
    texts = odd + odd[3:5] + [r["text"][:3000] for r in spark.read.parquet(f"{small}/documents.parquet").limit(60).collect()]
    got = aligned(spark, folder, list(enumerate(texts)))
    assert [r[0] for r in got] == list(range(len(texts)))
    assert [r[1:] for r in got] == plain(texts, spelled)
    assert all(r[1:] == (0, 0, 0, 0, 0, 0, "") for r in (got[0], got[1], got[5]))


def test_odd_tables(spark, folder):
    assert aligned(spark, folder, []) == []
    got = aligned(spark, folder, [(None, "a b"), (7, "a b"), (7, "a b"), (8, "word " * 300_000)])
    assert got[0][0] is None and got[1] == got[2] and got[0][1:] == got[1][1:]
    assert got[3][1] >= 300_000 and got[1][6] >= 3 * got[1][5] > 0


def test_texts_without_tokens(spark, folder):
    assert aligned(spark, folder, [(1, None), (2, "")]) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]


def test_chunks_are_summed_one_by_one(spark, folder):
    """A task holds the pairs of one chunk at a time, however many chunks it gets."""
    df = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    found = align_tokenizers(df, *[os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", PIECES)])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "collect_list" not in plan
