"""Near-duplicate groups equal those of comparing every pair of texts."""

import random
import re

from retailstar.llm.shingle_join import near_duplicate_groups

SCHEMA = "doc_id bigint, text string"


def by_all_pairs(rows):
    """{id: (number of shingles, smallest id reachable)} from sets of word tuples."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        todo = [i] if root[i] == i else []
        while todo:
            x = todo.pop()
            for y, s in sets.items():
                both = len(s & sets[x])
                if both and root[y] > i and 100 * both >= 75 * (len(s) + len(sets[x]) - both):
                    root[y] = i
                    todo.append(y)
    return {i: (len(s), root[i]) for i, s in sets.items()}


def made_up_rows(seed):
    """Texts with exact, near and borderline copies, and one passage in half of them."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(3000)}"
    passage = [word() for _ in range(40)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  two"), (6, "ÉCOLE a b c"), (7, "école a b c")]
    for _ in range(40):
        base = [word() for _ in range(draw.choice([3, 5, 6, 8, 30, 90, 200]))]
        if draw.random() < 0.5:
            base[2:2] = passage
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows) + 1, draw.choice([" ", "\n"]).join(copy)))
    return rows


def groups(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_equals_comparing_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        assert groups(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))) == by_all_pairs(rows)


def test_large_group_around_the_threshold(spark):
    """Many copies of one text, each with so many words changed that about half of all pairs are similar."""
    draw = random.Random(3)
    rows = []
    for length in (25, 60, 61):
        base = [f"b{length}_{k}" for k in range(length)]
        for _ in range(90):
            copy = list(base)
            for _ in range(draw.randrange(length // 9)):
                copy[draw.randrange(length)] = f"x{draw.randrange(9999)}"
            rows.append((len(rows) + 1, " ".join(copy[draw.randrange(3) :])))
    expected = by_all_pairs(rows)
    assert len({root for _, root in expected.values()}) > 30
    assert groups(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))) == expected


def test_empty_table_and_odd_columns(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(5, "a b c d e f", 1, 2), (9, "a b c d e f", 3, None), (9, "a b c d e f", 3, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, node int, key int")
    assert sorted(tuple(r) for r in near_duplicate_groups(df).collect()) == [(5, 2, 5), (9, 2, 5), (9, 2, 5)]
