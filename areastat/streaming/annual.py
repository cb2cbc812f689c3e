"""Streaming annual averages of monthly series.

The latest row of every period is kept in a sink (see
:mod:`areastat.streaming.latest`).  Monthly series are picked from the
catalog and averaged when the sink is read, so rows of a series that joins
the catalog later count too.  Late rows and revisions update their month, and
with it the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import exact_mean
from areastat.sources.tables import Tables
from areastat.streaming.latest import (observation_stream, read_latest, run_to_sink, state_folder,
                                       stream_source)


def annual_from_months(months: DataFrame, required: int = 12) -> DataFrame:
    """series_id, year, annual_mean, months from one current row per month."""
    non_null_month = F.when(F.col("value").isNotNull(), F.month("date"))
    out = (months.groupBy("series_id", F.year("date").alias("year"))
           .agg(F.count_distinct(non_null_month).cast("int").alias("months"),
                exact_mean("value").alias("_mean")))
    return out.select("series_id", "year",
                      F.when(F.col("months") == required, F.col("_mean")).alias("annual_mean"),
                      "months")


def stream_annual_average(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Annual means of monthly series, maintained by a stream over the saved rows."""
    source = stream_source(data_dir)
    folder = state_dir or state_folder(spark, "stream_annual_average", source)
    monthly = (Tables(spark, data_dir).series_catalog.filter(F.col("frequency") == "M")
               .select("series_id"))
    run_to_sink(observation_stream(spark, source), f"{folder}/sink", f"{folder}/checkpoint")
    return annual_from_months(read_latest(spark, f"{folder}/sink").join(monthly, "series_id"))
