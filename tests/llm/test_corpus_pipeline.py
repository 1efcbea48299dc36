"""Stages of the corpus pipeline on rows without an id of their own."""

from corpus_pipeline import drop_near_duplicates, redact_secrets


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    twice = [(1, text("a")), (2, text("b")), (3, text("a") + " more")]
    rows = [*twice, *twice, (None, text("c")), (None, text("d")), (None, text("b")), (None, text("d"))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*twice[:2], (None, text("c")), (None, text("d"))], key=str)


def test_extra_columns_keep_their_values(spark):
    # The credential is made up for the test.
    rows = [(1, "token = abcdefgh12345 end", 25, "mine", "own", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, secrets string, row_no string, doc string")
    kept = redact_secrets(spark, drop_near_duplicates(spark, docs, ""), "")
    (row,) = kept.collect()
    assert kept.columns == docs.columns and tuple(row)[3:] == ("mine", "own", "x")
    assert "abcdefgh12345" not in row["text"] and row["n_chars"] == len(row["text"])
