"""Column operators on texts, against plain Python over the same made-up texts."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from retailstar.llm import bpe, toxicity
from retailstar.llm.license_scan import find_licenses, whole_licenses
from retailstar.llm.phrase_fingerprint import fingerprint, likeness, phrase_fingerprint
from retailstar.llm.secret_scan import KINDS, find_secrets, redact

ODD = [None, "", " \n\t ", "é漢字 👩‍👩‍👧", "a" * 5000, "x<|endoftext|>y", "in " * 300]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def column(df, value):
    return [r[1] for r in sorted(df.select("doc_id", value.alias("value")).collect())]


def test_encoding_equals_the_tokenizers_library(spark, small):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs = tokenizers.Tokenizer.from_file(path)
    texts = ODD + [r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").limit(100).collect()]
    vocabulary = bpe.load_vocabulary(spark, path)
    df = frame(spark, texts).withColumn("ids", bpe.encode(vocabulary, "text"))
    want = [theirs.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert column(df, F.col("ids")) == want
    assert column(df, bpe.decode(vocabulary, "ids")) == [t or "" for t in texts]
    digest = lambda ids: hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
    plain = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert [tuple(r) for r in column(df, bpe.round_trip(vocabulary, "text"))] == [(len(i), digest(i), plain(t)) for i, t in zip(want, texts, strict=True)]
    assert frame(spark, []).select(bpe.round_trip(vocabulary, "text")).collect() == []


def test_toxicity_is_learned_and_held_out_texts_are_told_apart(spark):
    draw = random.Random(1)

    def text(toxic):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(30, 300))]
        for _ in range(max(1, len(words) // 40) if toxic else 0):
            words[draw.randrange(len(words))] = "vile" + draw.choice(["", "ness", "ly"])
        return " ".join(words)

    labels = [k % 2 for k in range(600)]
    model = toxicity.fit([text(y) for y in labels], labels)
    new = [k % 2 for k in range(200)]
    scores = column(frame(spark, [text(y) for y in new] + ODD), toxicity.toxicity_score(model, "text"))
    assert sum((s >= 0.5) == (y == 1) for s, y in zip(scores, new, strict=False)) >= 190
    assert scores[200:203] == [0, 0, 0] and all(0 <= s <= 1 for s in scores)
    assert column(frame(spark, ["a"]), toxicity.toxicity_score(toxicity.fit([], []), "text")) == [0]


def test_known_toxic_words_are_seen_inside_other_characters(spark):
    draw = random.Random(9)
    # Words are made up for the test.
    clean = lambda n=60: [f"w{draw.randrange(400)}" for _ in range(n)]
    labels = [k % 2 for k in range(600)]
    model = toxicity.fit([" ".join(clean() + ["vilegrub"] * y + clean(20)) for y in labels], labels)
    forms = ['"vilegrub"', "(vilegrub),", "overvilegrubbing", "".join([*clean(30), "vilegrub", *clean(30)])]
    scores = column(frame(spark, [" ".join([*clean(), f, *clean(20)]) for f in [*forms, "".join(clean(60))]]), toxicity.toxicity_score(model, "text"))
    assert all(s >= 0.5 for s in scores[:-1]) and scores[-1] < 0.5


def test_secrets_equal_plain_matching(spark):
    # Credentials are made up for the test.
    key = "AKIA" + "ABCDEFGH12345678"
    texts = ODD + [
        f'é token = "0123456789abcdef01234567" and {key} or password: abc, passwd=abcdef',
        "API_KEY:'x.y_z-1' secret= short secret = 12345 token=token=abcdef",
        "random Zx9Qw7Lk2Vb8Nm4Tr6Yp1Hs3 here, uuid 123e4567-e89b-12d3-a456-426614174000",
    ]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return sorted(found)

    df = frame(spark, texts).withColumn("secrets", find_secrets(F.col("text")))
    got = [[tuple(s) for s in spans] for spans in column(df, F.col("secrets"))]
    entropy = KINDS.index("entropy")
    assert [[s for s in spans if s[1] != entropy] for spans in got] == [plain(t or "") for t in texts]
    assert [[t[a:b] for a, k, b in spans if k == entropy] for t, spans in zip(texts[-1:], got[-1:], strict=True)] == [["Zx9Qw7Lk2Vb8Nm4Tr6Yp1Hs3"]]
    clean = column(df, redact(F.col("text"), F.col("secrets")))
    assert clean[-1].startswith("random [secret] here") and clean[: len(ODD)][:3] == ODD[:3]


def test_licence_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [f"é one.\n{notice}\nmore text", "RELEASED under the MIT license\n", "The licence of this road is unknown to us.", *ODD]
    found = column(frame(spark, texts), find_licenses("text"))
    assert [[s["license"] for s in x] for x in found] == [["Apache-2.0"], ["MIT"], []] + [[]] * len(ODD)
    assert texts[0][found[0][0]["start"] : found[0][0]["end"]] == notice


def test_common_forms_of_licences_are_found_inside_other_text(spark):
    mit = dict(whole_licenses())["MIT"]
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."
    apache = "Licensed under the Apache License, Version 2.0."
    # The owner is made up for the test.
    texts = [
        mit[mit.index("Permission") : mit.index("conditions:") + 11],
        f"A tool for maps. {gnu} It draws rivers.",
        "Copyright (c) 2020 Example Corp. All rights reserved.",
        f"This part was written by many people over the years. {apache} More follows.",
        "Before it. " + dict(whole_licenses())["GPL-2.0"] + " After it.",
    ]
    found = column(frame(spark, texts), find_licenses("text"))
    assert [[s["license"] for s in x] for x in found] == [["MIT"], ["GPL-3.0"], ["all-rights-reserved"], ["Apache-2.0"], ["GPL-2.0"]]
    assert texts[3][found[3][0]["start"] : found[3][0]["end"]] == apache


def test_fingerprints_tell_edits_from_other_texts(spark):
    draw = random.Random(2)
    text = lambda: " ".join(f"w{draw.randrange(5000)}" for _ in range(400))
    rows = [(k, t := text(), t[: len(t) * 3 // 4] + text()[: len(t) // 4], text()) for k in range(30)]
    rows += [(99, None, "", "words"), (100, "Same", "same", "漢字" * 50)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, other string")
    df = df.select("doc_id", *[phrase_fingerprint(c).alias(c) for c in ("text", "edited", "other")])
    got = df.select("doc_id", likeness("text", "edited").alias("edited"), likeness("text", "other").alias("other")).collect()
    assert all(r["edited"] > 0.35 > 0.2 > r["other"] for r in got if r["doc_id"] < 99)
    assert [(r["edited"], r["other"]) for r in sorted(got) if r["doc_id"] >= 99] == [(1, 0), (1, 0)]


def test_fingerprints_estimate_overlap_closely():
    draw = random.Random(3)
    off = []
    for _ in range(400):
        ids = [draw.getrandbits(64) for _ in range(1000)]
        a, b = fingerprint(set(ids[:800])), fingerprint(set(ids[200:]))
        equal = [a[k : k + 4] == b[k : k + 4] for k in range(0, len(a), 4)]
        off.append(sum(equal) / len(equal) - 0.6)
    assert (sum(x * x for x in off) / len(off)) ** 0.5 < 0.05
