"""Approximate jobs checked against exact answers computed here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from areastat.plans import coverage, series
from areastat.sources.tables import Tables


def test_distinct_counts_within_five_percent(spark, small_dir):
    t = Tables(spark, small_dir)
    got = {(r["measure"], r["frequency"]): r for r in series.distinct_series_approx(spark, small_dir).collect()}
    exact = (t.series_observations.join(t.series_catalog.select("series_id", "measure", "frequency"),
                                        "series_id", "left")
             .groupBy("measure", "frequency")
             .agg(F.count_distinct("series_id").alias("s"), F.count_distinct("series_id", "date").alias("p"),
                  F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for e in exact:
        g = got[(e["measure"], e["frequency"])]
        assert abs(g["series_count"] - e["s"]) <= 0.05 * e["s"]
        assert abs(g["period_count"] - e["p"]) <= 0.05 * e["p"]
        assert g["rows"] == e["n"]


def _incomes(spark, data_dir, by):
    rows = coverage.county_series_rows(Tables(spark, data_dir), ["MHINC"])
    rows = rows.filter(F.col("value").isNotNull())
    if "district" in by:
        rows = rows.filter(F.col("district").isNotNull())
    groups = {}
    for r in rows.collect():
        groups.setdefault(tuple(r[c] for c in by), []).append(r["value"])
    return groups


def test_district_median_is_a_middle_income(spark, odd_dir):
    groups = _incomes(spark, odd_dir, ["state", "district", "year"])
    out = coverage.district_median_income_approx(spark, odd_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r["state"], r["district"], r["year"])]
        n = len(values)
        v = r["median_income"]
        assert r["n"] == n and v in values
        need = math.floor(0.49 * n)
        assert sum(x <= v for x in values) >= need and sum(x >= v for x in values) >= need


def test_state_quantiles_have_the_right_rank(spark, odd_dir):
    groups = _incomes(spark, odd_dir, ["state", "year"])
    for r in coverage.state_income_quantiles_approx(spark, odd_dir).collect():
        values = sorted(groups[(r["state"], r["year"])])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = r[col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
