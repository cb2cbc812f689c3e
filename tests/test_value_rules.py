"""Value parsing rules checked on generated text against a plain Python rendering."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areastat.functions.values import numeric_code_between, parse_number, value_status

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def expected_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def expected_status(text):
    t = None if text is None else text.strip(" ")
    if t is None or t in ("", "."):
        return "missing"
    return "number" if DECIMAL.fullmatch(t) else "bad"


def expected_in_range(text, lo, hi):
    t = text.strip(" ")
    return bool(re.fullmatch(r"[0-9]+", t)) and lo <= int(t) <= hi


VALUE_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{0,12}(\.[0-9]{0,6})? ?\Z"),
    st.sampled_from([".", "", " . ", "1e5", "NaN", "12a", "--1", "1.2.3", "\t7", "٣"]),
    st.text(alphabet=" .+-0123456789eE,x", max_size=8),
)
CODES = st.one_of(st.from_regex(r"\A ?[0-9]{1,6} ?\Z"), st.sampled_from(["US000", "C1010", "2100A", ""]))

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(VALUE_TEXT, min_size=1, max_size=40))
def test_numbers_and_status(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(parse_number("v").alias("n"), value_status("v").alias("s")).collect()
    for text, row in zip(texts, got):
        assert row["n"] == expected_number(text), text
        assert row["s"] == expected_status(text), text


@SETTINGS
@given(st.lists(CODES, min_size=1, max_size=40), st.integers(0, 50000), st.integers(0, 50000))
def test_code_range(spark, codes, a, b):
    lo, hi = min(a, b), max(a, b)
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r["k"] for r in df.select(numeric_code_between("c", lo, hi).alias("k")).collect()]
    assert got == [expected_in_range(c, lo, hi) for c in codes]


def test_rows_keep_their_order_in_these_checks(spark):
    # The checks above compare row by row; a plain select keeps the input order.
    df = spark.createDataFrame([(str(i),) for i in range(100)], "v string")
    assert [r["v"] for r in df.select(F.col("v")).collect()] == [str(i) for i in range(100)]
