"""Plan shape: no Python UDFs, no cartesian products, no single-partition windows;
filters on stored columns reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from areastat.llm.decontamination import drop_contaminated
from areastat.plans import areas, series
from areastat.sources.tables import Tables
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "SinglePartition")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("table", [areas.state_table, areas.national_table])
def test_area_tables_have_no_slow_or_serial_steps(spark, small_dir, table):
    text = plan_text(table(Tables(spark, small_dir)))
    assert not [bad for bad in BANNED if bad in text]


def test_more_saved_rows_make_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(series, "DISTINCT_ROWS", 200, raising=False)
    rows = series.dedupe_observations(spark, small_dir)
    largest = rows.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]
    assert largest < 400


def test_dropping_contaminated_documents_leaves_texts_in_place(spark, scratch):
    # Made up for the test.
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("i1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"so {passage} so"), (2, "nothing of it"), (3, None)], "doc_id long, text string")
    kept = drop_contaminated(spark, docs, scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        assert "SortMergeJoin" not in plan_text(kept)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
