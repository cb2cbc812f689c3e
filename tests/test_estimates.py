"""Withheld employment and monthly GDP against plain versions on rows made for the tests."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from areastat.plans import estimates
from areastat.sources.tables import SCHEMAS


def test_withheld_cells_match_scaling_by_hand(spark):
    values = {("21001", "10"): 100, ("21003", "10"): 50, ("21005", "10"): None, ("21000", "23"): 60, ("21000", "31-33"): 80,
              ("21001", "23"): None, ("21001", "31-33"): None, ("21001", "44-45"): 30, ("21003", "23"): None, ("21003", "31-33"): 20,
              ("21005", "62"): None, ("21003", "62"): 70, ("21005", "23"): None}
    cells = spark.createDataFrame([(a, i, 2020, v, a[:2]) for (a, i), v in values.items()],
                                  "area_fips string, industry_code string, year int, value long, state string")
    unknown = {k: 1.0 for k, v in values.items() if v is None and k[1] != "10"}
    for _ in range(20):
        for side in (1, 0):
            for group in {k[side] for k in unknown}:
                total = values.get(("21000", group) if side else (group, "10"))
                left = None if total is None else total - sum(
                    v or 0 for k, v in values.items() if k[side] == group and k[0] != "21000" and k[1] != "10")
                inside = [k for k in unknown if k[side] == group]
                now = sum(unknown[k] for k in inside)
                if left is not None and left >= 0 and now > 0:
                    unknown.update({k: unknown[k] * left / now for k in inside})
    unknown["21005", "62"] = None  # neither a county total nor a state total
    found = {(r.area_fips, r.industry_code): r.estimate for r in estimates.fill_withheld(cells).collect()}
    assert found.keys() == unknown.keys() and found["21005", "62"] is None
    assert {k: v for k, v in found.items() if v is not None} == pytest.approx({k: v for k, v in unknown.items() if v is not None})
    # 21003 has 50 jobs and 90 in its known sectors, so only the state's total counts there.
    assert found["21001", "23"] + found["21001", "31-33"] == pytest.approx(70)


def test_monthly_gdp_changes_least(spark, scratch):
    def write(name, rows):
        columns = SCHEMAS[name].names
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")

    r = np.random.default_rng(1)
    annual = {2001: 1200.0, 2002: 1500.0, 2003: 900.0, 2005: 700.0}
    jobs = {(y, m): int(r.integers(50, 150)) for y in range(2001, 2006) for m in range(1, 13)}
    jobs[2002, 3] = 0
    write("county_codes", [{"fips": " 21001", "name": "A", "state": "KY"}])
    write("series_catalog", [{"series_id": "E", "measure": "EMPL", "frequency": "M", "geo_fips": "21001"}])
    write("series_observations", [{"series_id": "E", "date": date(y, m, 1), "value": str(v), "vintage_date": date(2020, 1, 1),
                                   "fetched_at": datetime(2020, 1, 1)} for (y, m), v in jobs.items()])
    write("gdp_regional", [{"Code": "CAGDP2-1", "GeoFips": "21001", "TimePeriod": str(y), "DataValue": f"{v:,.0f}"} for y, v in annual.items()])
    rows = sorted(estimates.monthly_county_gdp(spark, scratch).collect(), key=lambda x: x.date)
    assert [x.date.year for x in rows] == [y for y in annual for _ in range(12)]
    gdp, employed = (np.array([getattr(x, c) for x in rows]) for c in ("gdp", "employed"))
    assert gdp.reshape(-1, 12).sum(axis=1) == pytest.approx(list(annual.values()))
    assert employed[14] == pytest.approx(np.mean([jobs[2002, m] for m in range(1, 13) if m != 3]))
    # A single year follows employment; in a run, no other split of the years has smaller steps.
    assert gdp[36:] / employed[36:] == pytest.approx(np.full(12, 700 / employed[36:].sum()))

    def steps(x):
        return (np.diff(x / employed[:36]) ** 2).sum()

    for _ in range(200):
        other = r.normal(0, 1, (3, 12))
        assert steps(gdp[:36] + (other - other.mean(axis=1)[:, None]).ravel() * 0.01) > steps(gdp[:36])
