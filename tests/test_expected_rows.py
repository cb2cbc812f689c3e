"""Jobs on a few rows written by hand, with the rows they must return.

All areas, series and numbers are made up.
"""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from areastat.operators.vintages import current_values
from areastat.plans import changes, employment, maintenance, publish, responses, seasonal, series
from areastat.plans.inputs import current_of
from areastat.sources import files, keyed, sinks
from areastat.sources.tables import SCHEMAS, Tables
from areastat.streaming import latest

DAY = datetime(2021, 1, 2, 12)


def save(spark, folder, name, rows):
    """One input table with the given columns; the others are null."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def observation(series_id="A1", day=date(2020, 1, 1), value="1", vintage=date(2021, 1, 1), fetched=DAY):
    return {"series_id": series_id, "date": day, "value": value, "vintage_date": vintage, "fetched_at": fetched,
            "source_file": "f"}


def catalog(series_id, measure="POP", area="21001", frequency="A"):
    return {"series_id": series_id, "measure": measure, "geo_fips": area, "frequency": frequency}


def values(df):
    return {(r["series_id"], r["date"].year): r["value"] for r in df.collect()}


def test_merge_takes_rows_saved_after_a_finished_run(spark, scratch):
    def merge(rows):
        obs = spark.createDataFrame([tuple(r.values()) for r in rows], "series_id string, date date, value string, "
                                    "vintage_date date, fetched_at timestamp, source_file string")
        got = maintenance.merge_in_batches(spark, obs, scratch, maintenance._micros("2020-01-01T00:00:00Z"))
        want = current_values(obs)
        assert values(got) == values(want)
        return values(got)

    rows = [observation(fetched=datetime(2019, 5, 1)), observation("B1", fetched=datetime(2021, 5, 1))]
    assert merge(rows) == {("A1", 2020): 1, ("B1", 2020): 1}
    # A new period and a revision, both saved soon after the newest merged row.
    rows += [observation("B1", date(2021, 1, 1), "7", fetched=datetime(2021, 5, 2)),
             observation("B1", value="3", vintage=date(2021, 2, 1), fetched=datetime(2021, 5, 2))]
    assert merge(rows) == {("A1", 2020): 1, ("B1", 2020): 3, ("B1", 2021): 7}
    # A row from before the cutoff that arrives late.
    rows.append(observation("C1", value="9", fetched=datetime(2018, 5, 1)))
    assert merge(rows)[("C1", 2020)] == 9
    assert merge(rows) == merge(rows)


def test_employment_slices_with_other_column_orders(spark, scratch):
    for name, text in (("a", "area_fips,year,annual_avg_estabs,annual_avg_emplvl\n21001,2020,5,100\n"),
                       ("b", "annual_avg_emplvl,area_fips,year,annual_avg_estabs\n200,21003,2020,6\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(text)
    rows = files.read_employment_csv(spark, scratch).orderBy("area_fips").collect()
    assert [(r.area_fips, r.annual_avg_estabs, r.annual_avg_emplvl) for r in rows] == [("21001", 5, 100), ("21003", 6, 200)]


def test_missing_disclosure_code_is_not_suppressed(spark, scratch):
    def row(year, jobs, code):
        return {"area_fips": "21001", "own_code": 5, "industry_code": "102", "qtr": "A", "year": year,
                "annual_avg_emplvl": jobs, "disclosure_code": code}

    save(spark, scratch, "employment_counts", [row(2019, 100, None), row(2020, 150, " "), row(2021, 0, "N")])
    save(spark, scratch, "county_codes", [{"fips": "21001", "name": "Adair", "state": "KY"}])
    rows = employment.industry_employment_change(spark, scratch).orderBy("year").collect()
    assert [(r.suppressed, r.change_1yr) for r in rows] == [(False, None), (False, 50.0), (True, None)]


def test_two_series_of_one_area_stop_the_pivot(spark, scratch):
    save(spark, scratch, "series_catalog", [catalog("A1"), catalog("A2")])
    save(spark, scratch, "series_observations", [observation("A1"), observation("A2", date(2021, 1, 1))])
    with pytest.raises(ValueError, match="2 series of POP for area 21001"):
        series.pivot_measures_wide(spark, scratch)


def test_quarantine_reasons_and_clean_rows(spark, scratch):
    save(spark, scratch, "series_catalog", [catalog("A1")])
    save(spark, scratch, "series_observations", [
        observation(), observation(value="."), observation(value=" "), observation(value="x"), observation(value=None),
        observation("Z9"), observation(day=date(2020, 2, 1)), observation(vintage=date(2019, 1, 1))])
    out = os.path.join(scratch, "out")
    reasons = sorted(r.reason for r in series.quarantine_bad_values(spark, scratch, out).collect())
    assert reasons == ["bad_date", "bad_number", "bad_number", "early_vintage", "null_value", "unknown_series"]
    assert sorted(r.value for r in spark.read.parquet(f"{out}/clean").collect()) == [".", "1"]


def test_unreadable_commits_stop_the_stream(spark, scratch):
    assert latest.committed_buckets(spark, scratch) == {}
    assert sinks.read_records(spark, os.path.join(scratch, "none")) is None
    with pytest.raises(Exception):
        sinks.read_records(spark, "nosuchscheme://place/commits")


def test_large_buckets_get_several_files(spark, scratch):
    rows = spark.range(60000).selectExpr("'A1' as series_id", "date_add(date'1900-01-01', cast(id as int)) as date",
                                         "rand(1) as value", "current_date() as vintage_date", "current_timestamp() as fetched_at")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        buckets = keyed.upsert(spark, scratch, {}, rows, "v0")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    (folder,) = buckets.values()
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) > 1
    assert keyed.read(spark, buckets).count() == 60000


def test_reduction_deals_rows_by_series_and_period(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = Tables(spark, small_dir)
        plan = current_of(t, selection=t.series_catalog.select("series_id"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    between = plan[:plan.index("SortMergeJoin")]
    assert "Exchange hashpartitioning(series_id" in between and "date" in between.split("hashpartitioning(")[1][:60]


def test_series_answers_later_ones_win_and_broken_ones_are_set_aside(spark, scratch):
    def answer(name, hour, body, series_id="A1"):
        return {"source_file": name, "series_id": series_id, "fetched_at": datetime(2021, 1, 2, hour), "body": body}

    def body(*observations):
        return json.dumps({"observations": [{"value": v, "date": d} for d, v in observations], "realtime_start": "2021-01-02"})

    good = answer("a", 1, body(("2019-01-01", " 4 "), ("2020-01-01", "5"), ("2021-01-01", ".")))
    save(spark, scratch, "series_responses", [
        good, good, answer("b", 2, body(("2019-01-01", "6"), ("2020-01-01", "n/a"))), answer("c", 3, None),
        answer("d", 3, body(("2019-01-01", "9"))[:-2]), answer("e", 3, body(("2019-01-01", "9")) + " more"),
        answer("f", 3, '{"error_code": 429, "error_message": "Too many requests"}')])
    out = os.path.join(scratch, "out")
    rows = responses.decode_series_responses(spark, scratch, out).collect()
    assert {(r.date.year, r.value, r.fetched_at.hour) for r in rows} == {(2019, 6.0, 2), (2020, 5.0, 1), (2021, None, 1)}
    unusable = {(r.source_file, r.reason) for r in spark.read.parquet(f"{out}/unusable").collect()}
    broken = "incomplete or not in the expected form"
    assert unusable == {("c", "no body"), ("d", broken), ("e", broken), ("f", "error message")}


def test_survey_answers_in_any_column_order(spark, scratch):
    bodies = ['[["state","V1M","county","V1E","NAME"],["21","-555555555","001",null," Ad\\u00e9 County, X "]]',
              '[["NAME","V1E","state"],["X","12","21"]]', '[["V1E","V2M","us"],["7","3","1"]]', '[["V1E","us"],["8"', '[]']
    save(spark, scratch, "survey_responses", [{"source_file": str(i), "year": "2020", "fetched_at": DAY, "body": b}
                                              for i, b in enumerate(bodies)])
    out = os.path.join(scratch, "out")
    rows = responses.decode_survey_responses(spark, scratch, out).collect()
    assert {tuple(r) for r in rows} == {
        ("21001", 2020, "V1", "Ad\u00e9 County, X", None, None), ("21", 2020, "V1", "X", 12.0, None),
        ("1", 2020, "V1", None, 7.0, None), ("1", 2020, "V2", None, None, 3.0)}
    assert {r.source_file for r in spark.read.parquet(f"{out}/unusable").collect()} == {"3", "4"}


def test_changes_between_two_days(spark, scratch):
    save(spark, scratch, "county_codes", [{"fips": " 21001", "name": "Adair", "state": "KY"}])
    save(spark, scratch, "series_catalog", [catalog("I1", "MHINC"), catalog("P1", "POP")])
    old, new = date(2022, 1, 1), date(2023, 6, 1)
    save(spark, scratch, "series_observations", [
        observation("I1", value="100", vintage=old), observation("I1", value="110", vintage=new),
        observation("I1", date(2021, 1, 1), "120", new), observation("P1", value="1.5", vintage=old),
        observation("P1", date(2021, 1, 1), "2", old), observation("P1", date(2021, 1, 1), ".", new)])
    rows = changes.indicator_release_changes(spark, scratch).collect()
    assert {(r.date.year, r.indicator, r.before, r.after, r.difference, r.change) for r in rows} == {
        (2020, "household_income", 100.0, 110.0, 10.0, "revised"), (2021, "household_income", None, 120.0, None, "new"),
        (2021, "county_population", 2000.0, None, None, "withdrawn")}
    assert changes.indicator_release_changes(spark, scratch, "2023-12-31", "2023-12-31").count() == 0


def test_seasonal_pattern_is_removed(spark):
    factors = [1 + 0.3 * math.sin(2 * math.pi * m / 12) for m in range(12)]
    rows = [("A", date(2010 + i // 12, i % 12 + 1, 1), 5 * factors[i % 12]) for i in range(60)]
    rows += [("short", date(2010, m, 1), 5.0) for m in range(1, 13)]
    got = seasonal.seasonally_adjust(spark.createDataFrame(rows, "series_id string, date date, value double")).collect()
    for r in got:
        if r.series_id == "short":
            assert r.trend is None and r.adjusted is None
        else:
            assert r.adjusted == pytest.approx(5) and r.seasonal_factor == pytest.approx(factors[r.date.month - 1])


def test_each_state_is_published_under_its_own_labels(spark, small_dir, scratch):
    rows = publish.publish_measures_labels(spark, small_dir, scratch).collect()
    state = min({r.table_name for r in rows} - {"state", "nation"})
    for table in ("state", "nation", state):
        labels = [r.label for r in sorted(rows, key=lambda r: r.position) if r.table_name == table]
        assert spark.table(f"labelled_{table.lower()}").columns == labels
    assert {r.label for r in rows if r.table_name == state} >= {f"{state.lower()}_hhi_chg", "GDP in thousands"}
