"""Batch merge, streaming upkeep and publishing survive stops and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from areastat.operators.vintages import current_values, merge_latest
from areastat.plans import maintenance, publish, series
from areastat.sources.sinks import latest_release
from areastat.sources.tables import Tables
from areastat.streaming import annual, latest

COLS = ["series_id", "date", "value", "vintage_date", "fetched_at"]


def _same(a, b):
    return a.select(*COLS).exceptAll(b.select(*COLS)).count() == 0 and \
        b.select(*COLS).exceptAll(a.select(*COLS)).count() == 0


def test_merge_resumes_after_a_stop(spark, small_dir, scratch):
    obs = Tables(spark, small_dir).series_observations
    cutoff = maintenance._micros("2020-01-01T00:00:00Z")
    partial = maintenance.merge_in_batches(spark, obs, scratch, cutoff, 365, max_batches=2)
    want = series.current_series_table(Tables(spark, small_dir))
    assert partial.count() <= want.count()
    done = maintenance.merge_in_batches(spark, obs, scratch, cutoff, 365)
    assert _same(done, want)
    again = maintenance.merge_in_batches(spark, obs, scratch, cutoff, 365)
    assert _same(again, want)


def test_replayed_batch_changes_nothing(spark, small_dir):
    obs = Tables(spark, small_dir).series_observations.select(*COLS)
    base = current_values(obs.filter(F.year("fetched_at") < 2015))
    batch = current_values(obs.filter(F.year("fetched_at") >= 2015))
    once = merge_latest(base, batch)
    twice = merge_latest(once, batch)
    assert _same(once, twice)
    assert _same(once, current_values(obs))


def test_stream_takes_late_files_and_restarts(spark, small_dir, scratch):
    obs = Tables(spark, small_dir).series_observations
    data = os.path.join(scratch, "data")
    # Two arrivals in save order; the second holds the late rows too.
    obs.filter(F.col("fetched_at") < "2012-01-01").write.parquet(f"{data}/series_observations_1.parquet")
    state = os.path.join(scratch, "state")
    first = latest.stream_latest_values(spark, data, state_dir=state)
    assert _same(first, current_values(obs.filter(F.col("fetched_at") < "2012-01-01")))
    obs.filter(F.col("fetched_at") >= "2012-01-01").write.parquet(f"{data}/series_observations_2.parquet")
    second = latest.stream_latest_values(spark, data, state_dir=state)
    assert _same(second, current_values(obs))
    third = latest.stream_latest_values(spark, data, state_dir=state)
    assert _same(third, second)


def test_stream_annual_average_matches_batch(spark, small_dir, scratch):
    got = annual.stream_annual_average(spark, small_dir, state_dir=scratch)
    want = series.resample_annual(spark, small_dir).select(
        "series_id", F.year("date").alias("year"), "annual_mean", F.col("observations").alias("months"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _same_rows(_, published, job_output):
    renamed = published.toDF(*job_output.columns)
    return renamed.exceptAll(job_output).count() == 0 and job_output.exceptAll(renamed).count() == 0


def test_publish_is_atomic(spark, small_dir, scratch):
    root = os.path.join(scratch, "published")
    manifest = {r["table_name"]: r for r in publish.publish_measures(spark, small_dir, root).collect()}
    assert {k: v["column_count"] for k, v in manifest.items()} == {"state": 15, "nation": 16, "county": 43}
    first = latest_release(spark, root)
    county = publish.read_published(spark, root, "county")

    def seen():
        """The county table as a reader finds it, and the files behind it."""
        view = spark.table("dashboard_county")
        return view.count(), sorted(view.inputFiles())

    current = seen()
    assert current[0] == manifest["county"]["row_count"]
    assert county.count() == manifest["county"]["row_count"]
    assert "US GDP in thousands" in publish.read_published(spark, root, "nation").columns
    # The shared series reduction gives the same tables as the stand-alone jobs.
    from areastat.plans import areas, county
    assert _same_rows(county, publish.read_published(spark, root, "county"),
                      county.county_measures(spark, small_dir))
    assert _same_rows(county, publish.read_published(spark, root, "state"),
                      areas.state_measures(spark, small_dir))
    assert _same_rows(county, publish.read_published(spark, root, "nation"),
                      areas.national_measures(spark, small_dir))
    with pytest.raises(Exception):
        publish.publish_measures(spark, os.path.join(scratch, "missing"), root)
    assert seen() == current
    assert latest_release(spark, root) == first
    assert publish.read_published(spark, root, "county").count() == manifest["county"]["row_count"]
    again = {r["table_name"]: r["row_count"] for r in publish.publish_measures(spark, small_dir, root).collect()}
    assert again == {k: v["row_count"] for k, v in manifest.items()}
    assert latest_release(spark, root) != first
    assert seen()[0] == current[0] and seen()[1] != current[1]


def test_stream_rewrites_only_touched_buckets(spark, small_dir, scratch):
    obs = Tables(spark, small_dir).series_observations
    data = os.path.join(scratch, "data")
    one = obs.select("series_id").distinct().orderBy("series_id").first()["series_id"]
    late = F.col("series_id") == one
    obs.filter(~late).write.parquet(f"{data}/series_observations_1.parquet")
    state = os.path.join(scratch, "state")
    latest.stream_latest_values(spark, data, state_dir=state)
    before = latest.committed_buckets(spark, f"{state}/sink")
    obs.filter(late).write.parquet(f"{data}/series_observations_2.parquet")
    after_rows = latest.stream_latest_values(spark, data, state_dir=state)
    after = latest.committed_buckets(spark, f"{state}/sink")
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(changed) == 1
    assert _same(after_rows, current_values(obs))


def test_merge_leaves_other_years_alone(spark, scratch):
    def saved_rows(*rows):
        return spark.createDataFrame(rows, "series_id string, date string, value string, vintage_date string, fetched_at string").select(
            "series_id", F.to_date("date").alias("date"), "value", F.to_date("vintage_date").alias("vintage_date"),
            F.to_timestamp("fetched_at").alias("fetched_at"))

    cutoff = maintenance._micros("2020-01-01T00:00:00Z")
    first = saved_rows(("A1", "2000-01-01", "1", "2000-02-01", "2000-02-02"), ("A1", "2019-01-01", "2", "2019-02-01", "2019-02-02"))
    both = first.union(saved_rows(("A1", "2019-01-01", "3", "2021-02-01", "2021-02-02")))
    before = set(maintenance.merge_in_batches(spark, first, scratch, cutoff).inputFiles())
    merged = maintenance.merge_in_batches(spark, both, scratch, cutoff)
    assert len(before & set(merged.inputFiles())) == 1
    assert sorted((r.date.year, r.value) for r in merged.collect()) == [(2000, 1.0), (2019, 3.0)]
