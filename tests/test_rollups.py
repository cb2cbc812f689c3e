"""Rollups and distress ranks on small made-up counties."""

from __future__ import annotations

from datetime import date

from areastat.plans.rollups import county_distress_index, indicator_rollups, rank_distress, roll_up

DAY = date(2020, 1, 1)


def test_levels_of_districts_gaps_and_counties_without_district(spark):
    counties = [("AA", "North", "1", 1.0, 10.0), ("AA", "North", "2", None, 10.0), ("AA", None, "3", 3.0, 10.0),
                ("BB", "North", "4", 4.0, 10.0), ("CC", None, "5", 1.0, 0.0), ("DD", "Far", "6", 1.0, None)]
    rows = spark.createDataFrame([(s, d, f, DAY, "x", p, w) for s, d, f, p, w in counties],
                                 "state string, district string, fips string, date date, indicator string, part double, whole double")
    found = {tuple(r)[:4]: tuple(r)[6:] for r in roll_up(rows).collect()}
    assert found == {
        ("nation", None, None, None): (6, 2, 9.0, 30.0, 30.0),
        ("state", "AA", None, None): (3, 1, 4.0, 20.0, 20.0), ("state", "BB", None, None): (1, 0, 4.0, 10.0, 40.0),
        ("state", "CC", None, None): (1, 0, 1.0, 0.0, None), ("state", "DD", None, None): (1, 1, None, None, None),
        ("district", "AA", "North", None): (2, 1, 1.0, 10.0, None), ("district", "AA", None, None): (1, 0, 3.0, 10.0, 30.0),
        ("district", "BB", "North", None): (1, 0, 4.0, 10.0, 40.0), ("district", "CC", None, None): (1, 0, 1.0, 0.0, None),
        ("district", "DD", "Far", None): (1, 1, None, None, None),
        ("county", "AA", "North", "1"): (1, 0, 1.0, 10.0, 10.0), ("county", "AA", "North", "2"): (1, 1, None, None, None),
        ("county", "AA", None, "3"): (1, 0, 3.0, 10.0, 30.0), ("county", "BB", "North", "4"): (1, 0, 4.0, 10.0, 40.0),
        ("county", "CC", None, "5"): (1, 0, 1.0, 0.0, None), ("county", "DD", "Far", "6"): (1, 1, None, None, None)}
    assert roll_up(rows.limit(0)).count() == 0


def test_every_level_adds_up_to_the_nation(spark, small_dir):
    rows = indicator_rollups(spark, small_dir).toPandas()
    sums = rows.groupby(["date", "indicator", "level"])[["counties", "missing", "part", "whole"]].sum().reset_index()
    for _, levels in sums.groupby(["date", "indicator"]):
        assert len(levels) == 4 and (levels.drop(columns=["date", "indicator", "level"]).nunique() == 1).all()


def test_distress_ranks_with_ties_and_gaps(spark):
    values = [9.0, 8.0, 8.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0, None]
    rows = spark.createDataFrame([(str(k), DAY, v) for k, v in enumerate(values)], "fips string, date date, distress_index double")
    found = sorted((int(r.fips), r.distress_rank, r.level) for r in rank_distress(rows).collect())
    assert [f[1] for f in found] == [1, 2, 2, 4, 5, 6, 7, 8, 9, 10, None]
    assert [f[2] for f in found] == ["distressed", "at-risk", "at-risk", *["transitional"] * 4, "competitive", "competitive",
                                     "attainment", None]


def test_distress_index_from_the_ratios(spark, small_dir):
    for r in county_distress_index(spark, small_dir).collect():
        ratios = [r.unemployment_ratio, r.poverty_ratio, r.income_ratio]
        if None in ratios:
            assert (r.distress_index, r.distress_rank, r.level) == (None, None, None)
        else:
            assert abs(r.distress_index - sum(ratios) / 3) < 0.00501 and r.distress_rank > 0
