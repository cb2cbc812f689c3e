"""The forecast's fit against a direct least-squares sum, and held-out accuracy."""

from __future__ import annotations

import random

import pytest

from areastat.plans import forecast


def made_up_history(spark, counties=30, first=2000, last=2020, ends_early=()):
    """Made-up county rates that move on by 1.3 times the distance seen at the year's end."""
    draw = random.Random(7)
    rows = []
    for c in range(counties):
        rate = 5.0 + c % 5
        for year in range(first, last + 1 - (c in ends_early)):
            momentum = draw.gauss(0, 0.5)
            following = max(0.5, rate + 1.3 * momentum + draw.gauss(0, 0.05))
            over = year == last - (c in ends_early)
            rows.append(("S", "D", f"{c:05d}", f"c{c}", year, rate, momentum, None if over else following))
            rate = following
    return rows, spark.createDataFrame(rows, "state string, district string, fips string, name string, year int, "
                                             "rate double, momentum double, next_rate double")


def test_each_fit_uses_only_what_was_known(spark):
    rows, history = made_up_history(spark)
    fitted = forecast.slopes(history, [2015, 2018])
    for year, slope in fitted.items():
        known = [(r[6], r[7] - r[5]) for r in rows if r[7] is not None and r[4] + 1 < year]
        assert slope == pytest.approx(sum(x * y for x, y in known) / sum(x * x for x, _ in known))


def test_model_beats_naive_on_held_out_years(spark):
    scores = forecast.backtest(made_up_history(spark)[1], [2018, 2019, 2020]).collect()
    assert len(scores) == 3 and all(r["model_mae"] < r["naive_mae"] / 2 for r in scores)


def test_all_counties_are_forecast_for_the_same_year(spark):
    out = {r["fips"]: r for r in forecast.forecast_counties(made_up_history(spark, ends_early=(3,))[1]).collect()}
    assert len(out) == 30 and {r["forecast_year"] for r in out.values()} == {2021}
    assert out["00003"]["method"] == "naive" and out["00003"]["forecast_rate"] == out["00003"]["last_rate"]
    assert {r["method"] for f, r in out.items() if f != "00003"} == {"model"}


def test_forecast_of_the_stored_tables(spark, small_dir):
    out = forecast.unemployment_forecast(spark, small_dir).collect()
    assert out and len({r["forecast_year"] for r in out}) == 1 and len({r["fips"] for r in out}) == len(out)
    assert all(r["forecast_rate"] is not None and r["forecast_rate"] >= 0 for r in out)


def test_an_empty_history_gives_no_rows(spark):
    history = made_up_history(spark)[1].filter("false")
    assert forecast.forecast_counties(history).count() == 0
