"""Ranges of the mean revision against resampling the revisions themselves."""

from __future__ import annotations

import numpy as np

from areastat.plans.revisions import mean_ranges


def test_ranges_match_plain_resampling(spark):
    r = np.random.default_rng(5)
    groups = {"even": r.normal(0, 1, 500), "narrow": 50 + r.normal(0, 0.001, 80), "two": np.array([5.0, 5.2] * 20),
              "skewed": np.exp(r.normal(0, 1.5, 300)), "outlier": np.array([0.0] * 39 + [1000.0]), "same": np.full(40, 0.1),
              "few": r.normal(0, 1, 29), "one": np.array([-2.5])}
    rows = [(name, None, float(v)) for name, x in groups.items() for v in x]
    df = spark.createDataFrame(rows, "measure string, frequency string, revision double")
    found = {row.measure: row for row in mean_ranges(df, ["measure", "frequency"]).collect()}
    assert found == {row.measure: row for row in mean_ranges(df.orderBy("revision").repartition(3), ["measure", "frequency"]).collect()}
    for name, x in groups.items():
        row = found[name]
        assert row.revisions == len(x) and abs(row.mean_revision - x.mean()) <= 1e-12 * np.abs(x).max()
        if len(x) < 30:
            assert row.low is None and row.high is None
            continue
        low, high = np.percentile(r.choice(x, (20000, len(x))).mean(axis=1), [2.5, 97.5])
        allowed = 0.3 * x.std() / len(x) ** 0.5 + 1e-9
        assert abs(row.low - low) <= allowed and abs(row.high - high) <= allowed, name
    assert mean_ranges(df.limit(0), ["measure", "frequency"]).count() == 0
