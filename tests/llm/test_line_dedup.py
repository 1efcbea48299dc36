"""Later copies of passages go, first ones and everything else stay."""

import random

from retailstar.llm.line_dedup import deduplicate_lines

SCHEMA = "doc_id bigint, text string"


def sentence(draw, words=8):
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(words)) + ". "


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_only_the_first_of_shared_passages_stays(spark):
    draw = random.Random(4)
    passage = "".join(sentence(draw) for _ in range(7))
    short = sentence(draw)
    long = sentence(draw, 60)
    own = [[sentence(draw) for _ in range(6)] for _ in range(9)]
    rows = [(k, "".join([*x[:3], passage if k % 3 else long, short, *x[3:]])) for k, x in enumerate(own)]
    rows += [(20, rows[0][1]), (21, "Again.\n" * 100), (22, None), (23, ""), (24, short)]
    got = texts(deduplicate_lines(spark.createDataFrame(rows, SCHEMA)))
    joined = "".join(t or "" for t in got.values())
    assert got[0] == rows[0][1] and got[1] == rows[1][1]
    for k in range(2, 9):
        assert got[k] == "".join([*own[k][:3], short, *own[k][3:]]) or got[k] == "".join([*own[k][:3], *own[k][3:]])
    assert joined.count(passage) == joined.count(long) == 1
    assert got[20] == "" and got[21] == "Again.\n" and got[22] is None and got[23] == "" and got[24] == short


def test_other_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "One.", "a", 5), (1, "One.", "a", 5), (None, "Two.", None, None)], SCHEMA + ", key string, runs int")
    out = deduplicate_lines(df)
    assert out.columns == df.columns and sorted(map(str, out.collect())) == sorted(map(str, df.collect()))
    assert deduplicate_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_inside_other_sentences_are_found(spark):
    draw = random.Random(5)
    words = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    passage, short = words(25) + ". " + words(25), words(49)
    rows = [(k, f"{words(30)} {passage} {words(9)}. {short}\n{words(20)}") for k in range(3)]
    got = texts(deduplicate_lines(spark.createDataFrame(rows, SCHEMA)))
    assert got == {k: t if k == 0 else t.replace(passage + " ", "") for k, t in rows}


def test_deleted_runs_equal_those_of_a_plain_search(spark):
    draw = random.Random(6)
    # Few words and copied parts, so that runs overlap, touch and repeat within a text.
    rows = []
    for k in range(60):
        own = [draw.choice("abcdef") for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(3) if rows else 0):
            theirs = draw.choice(rows)[1].split()
            own += theirs[draw.randrange(9) : draw.randrange(9, 60)] + [draw.choice("abcdef")]
        rows.append((k, " ".join(own)))
    for size in (1, 2, 7, 12):
        seen, want = set(), {}
        for k, text in rows:
            words, gone = text.split(), set()
            for i in range(len(words) - size + 1):
                window = tuple(words[i : i + size])
                gone.update(range(i, i + size) if window in seen else ())
                seen.add(window)
            want[k] = [w for i, w in enumerate(words) if i not in gone]
        got = texts(deduplicate_lines(spark.createDataFrame(rows, SCHEMA), size))
        assert {k: t.split() for k, t in got.items()} == want


def test_full_copies_go_although_an_earlier_text_quotes_a_part(spark):
    draw = random.Random(8)
    parts = [sentence(draw, 13) for _ in range(4)]
    own = [sentence(draw) for _ in range(4)]
    rows = [(0, own[0] + parts[1] + parts[2] + own[1]), (1, own[2] + "".join(parts)), (2, own[3] + "".join(parts))]
    assert texts(deduplicate_lines(spark.createDataFrame(rows, SCHEMA))) == dict(rows[:2]) | {2: own[3]}


def test_only_texts_that_lose_something_are_shuffled(spark):
    rows = [(k, f"Own text {k}. " + "Again. " * 60 * (k % 2)) for k in range(40)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = deduplicate_lines(spark.createDataFrame(rows, SCHEMA))
        plan = out._jdf.queryExecution().executedPlan().toString()
        got = texts(out)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all(got[k] == text for k, text in rows[::2]) and all(got[k] != text for k, text in rows[1::2])
    assert "SortMergeJoin" in plan and "SortMergeJoin" not in plan.split("\n   +- ")[-1]
