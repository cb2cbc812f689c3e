"""Null, shared and repeated ids, ties, and the next text of every row.  All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from areastat.llm import decontamination, fingerprints, resampling

ROWS = "doc_id long, text string, row string"


@pytest.fixture()
def benchmark_dir(spark, scratch):
    """A folder with a benchmark of one passage."""
    item = [("q1", "one two three four five six seven eight nine ten eleven")]
    spark.createDataFrame(item, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_only_contaminated_rows_go_whatever_their_ids(spark, benchmark_dir):
    passage = "so: One two three four five six seven eight nine ten!"
    rows = [(1, passage, "a"), (1, "clean", "b"), (None, passage, "c"), (None, "clean", "d"), (2, "clean", "e"),
            (2, "clean", "e"), (3, None, None)]
    out = decontamination.drop_contaminated(spark, spark.createDataFrame(rows, ROWS), benchmark_dir)
    assert out.columns == ["doc_id", "text", "row"]
    assert sorted(r.row or "" for r in out.collect()) == ["", "b", "d", "e", "e"]


@pytest.mark.parametrize("k, expected", [(0, 0), (3, 3), (11, 11), (12, 12), (13, 12)])
def test_sample_has_its_size_among_equal_rows(spark, k, expected):
    rows = [(7, 1.0)] * 10 + [(8, 900.0), (9, -900.0), (10, None)]
    drawn = resampling.draw(spark.createDataFrame(rows, "doc_id long, log_weight double"), k)
    assert drawn.columns == ["doc_id", "log_weight", "selected"] and drawn.count() == 13
    chosen = [r.doc_id for r in drawn.filter("selected").collect()]
    assert len(chosen) == expected and None not in chosen and (not k or 8 in chosen) and (9 in chosen) == (k > 11)


@pytest.mark.parametrize("size", [1, 2, 40, 5000])
def test_next_text_follows_the_order_of_ids(spark, size):
    rows = [(k * 7919 % 100003, f"text {k}") for k in range(size)]
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    line = sorted(rows)
    assert found == {a[0]: b[1] for a, b in zip(line, line[1:] + line[:1])}


def test_next_text_with_null_and_repeated_ids(spark):
    rows = [(None, "n"), (None, "n"), (1, "a"), (1, "a"), (2, None), (3, "c")]
    out = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted(((r.doc_id or 0, r.text or "", r.next_text or "") for r in out.collect()))
    assert found == [(0, "n", "a"), (0, "n", "n"), (1, "a", ""), (1, "a", "a"), (2, "", "c"), (3, "c", "n")]
    assert fingerprints.with_next(out.limit(0)).count() == 0


def test_common_beginning_of_text_columns(spark):
    pairs = [("", ""), ("abc", "abd"), ("abc", ""), ("abc", "abcabc"), ("é梦𝒳x", "é梦𝒳y"), ("x" * 400000, "x" * 399999 + "y"), (None, "a")]
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "k long, a string, b string")
    out = fingerprints.add_fingerprints(df, {"a": "fa", "b": "fb"}, heads={"head": ("a", "b")}).orderBy("k").collect()
    assert [r["head"] for r in out] == [len(os.path.commonprefix([a or "", b])) for a, b in pairs]
