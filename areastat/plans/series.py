"""Jobs over the series store: current values, vintages, lags and changes.

Every job starts from ``series_observations`` and reduces it with the
map-side combined aggregates of :mod:`areastat.operators.vintages`.  Filters
on series_id, date and vintage_date are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import (EXACT_DECIMAL, exact_mean, parse_number, relative_change,
                                       value_status)
from areastat.operators.geography import counties
from areastat.operators.joins import full_join_null_safe as null_safe_full_join
from areastat.operators.lags import day_number, month_day_axis, positional_lag, prior
from areastat.operators.reshape import resample_annual as resample
from areastat.operators.reshape import strict_pivot
from areastat.operators.vintages import current_values, first_and_latest, values_as_of
from areastat.plans.inputs import catalog_series, series_current
from areastat.session import new_run_folder
from areastat.sources.sinks import write_table
from areastat.sources.tables import Tables

OBS_COLUMNS = ["series_id", "date", "value", "vintage_date", "fetched_at"]

# Distinct rows that one task holds, in about 250 MB.
DISTINCT_ROWS = 500_000

# The weekly national claims series.
CLAIMS_SERIES = "ICLAIMSUS000W"


def _obs(t: Tables) -> DataFrame:
    return t.series_observations.select(*OBS_COLUMNS)


def current_series_table(t: Tables) -> DataFrame:
    """series_id, date, value, vintage_date, fetched_at, revisions."""
    return current_values(_obs(t), with_revisions=True)


def current_series_values(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Latest published value of every series period, written as a table.

    The table is clustered by series_id and sorted by (series_id, date) inside
    each file, so readers that select series skip most row groups.  It is
    written to a new folder (``output`` or one below the shared folder) and
    read back from there.
    """
    target = output or new_run_folder(spark, "current_series_values")
    table = current_series_table(Tables(spark, data_dir))
    write_table(table.repartition("series_id").sortWithinPartitions("series_id", "date"), target)
    return spark.read.parquet(target).select("series_id", "date", "value", "vintage_date",
                                             "fetched_at", "revisions")


def first_release_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First published and latest value of every series period and the revision between them."""
    fl = first_and_latest(_obs(Tables(spark, data_dir)))
    return fl.select("series_id", "date", "first_value", "first_vintage_date", "latest_value",
                     (F.col("latest_value") - F.col("first_value")).alias("revision"))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: periods, periods revised after first release, mean and max absolute revision."""
    obs = _obs(Tables(spark, data_dir))
    fl = first_and_latest(obs)
    revised = F.col("first_vintage_date") != F.col("latest_vintage_date")
    # Revisions are differences of published decimals, taken in decimal so the
    # mean does not depend on the order rows are combined in.
    diff = F.col("latest_value").cast(EXACT_DECIMAL) - F.col("first_value").cast(EXACT_DECIMAL)
    abs_rev = F.when(revised, F.abs(diff))
    return (fl.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.count(F.when(revised, F.lit(1))).alias("revised_periods"),
                 exact_mean(abs_rev).alias("mean_abs_revision"),
                 F.max(abs_rev).cast("double").alias("max_abs_revision")))


def series_as_of(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30") -> DataFrame:
    """Each series' values as published on a given day (later vintages ignored)."""
    cur = values_as_of(_obs(Tables(spark, data_dir)), as_of)
    return cur.select("series_id", "date", "value", "vintage_date")


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct saved rows (all six columns, null equal to null) with their number of copies.

    Nearly all rows are distinct, so a task must hold all that it is dealt.  More rows
    therefore make more tasks, not larger ones; counting them reads no column.
    """
    obs = Tables(spark, data_dir).series_observations
    tasks = max(spark.sparkContext.defaultParallelism, obs.count() // DISTINCT_ROWS + 1)
    return (obs.repartition(tasks, "series_id", "date", "vintage_date", "fetched_at")
            .groupBy("series_id", "date", "value", "vintage_date", "fetched_at", "source_file")
            .agg(F.count(F.lit(1)).alias("copies")))


def quarantine_rules(t: Tables) -> DataFrame:
    """Every saved row with the first rule it fails (null ``reason`` when it passes)."""
    obs = t.series_observations
    cat = t.series_catalog.select("series_id", F.col("frequency").alias("_frequency"))
    j = obs.join(cat, "series_id", "left")
    status = value_status("value")
    period_start = (F.when(F.col("_frequency") == "A",
                           (F.month("date") == 1) & (F.dayofmonth("date") == 1))
                    .when(F.col("_frequency") == "M", F.dayofmonth("date") == 1)
                    .when(F.col("_frequency") == "W", F.dayofweek("date") == 7)
                    .otherwise(F.lit(False)))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when((status == "bad") | (F.trim("value") == ""), F.lit("bad_number"))
              .when(F.col("_frequency").isNull(), F.lit("unknown_series"))
              .when(~period_start, F.lit("bad_date"))
              .when(F.col("vintage_date") < F.col("date"), F.lit("early_vintage")))
    return j.withColumn("reason", reason).drop("_frequency")


def quarantine_bad_values(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Saved rows that fail validation, with the first failing rule, written aside.

    The clean rows are written to ``clean`` beside them, with the columns of the
    input, ready for ingestion.
    """
    target = output or new_run_folder(spark, "quarantine")
    checked = quarantine_rules(Tables(spark, data_dir))
    write_table(checked.filter(F.col("reason").isNull()).drop("reason"), f"{target}/clean")
    write_table(checked.filter(F.col("reason").isNotNull()), f"{target}/quarantined")
    return spark.read.parquet(f"{target}/quarantined").select("series_id", "date", "value", "vintage_date",
                                             "fetched_at", "source_file", "reason")


def ingested_observations(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected rows) of the series store.

    Typed rows: one per (series_id, date, vintage_date) whose value is a number
    or missing; the value of the last save wins, ``first_fetched_at`` is the
    earliest save.  Rejected rows carry text that is neither.
    """
    obs = t.series_observations
    status = value_status("value")
    good = obs.filter(status != "bad")
    # Saves of one vintage at the same time are copies, so the last save's value is unique.
    typed = (good.groupBy("series_id", "date", "vintage_date")
             .agg(F.max_by(parse_number("value"), F.col("fetched_at")).alias("value"),
                  F.min("fetched_at").alias("first_fetched_at"))
             .select("series_id", "date", "vintage_date", "value",
                     F.col("value").isNull().alias("missing"), "first_fetched_at"))
    cat = t.series_catalog.select("series_id", "frequency", "geo_fips")
    typed = typed.join(cat, "series_id", "left")
    rejected = obs.filter(status == "bad")
    return typed, rejected


def ingest_series_observations(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed table of published values, partitioned by frequency; unparseable rows set aside.

    The result is a pure function of the input rows, so a rerun after a stop
    writes the same table.
    """
    target = output or new_run_folder(spark, "ingest_series")
    typed, rejected = ingested_observations(Tables(spark, data_dir))
    write_table(rejected, f"{target}/rejected")
    write_table(typed, f"{target}/observations", partition_by=["frequency"])
    return spark.read.parquet(f"{target}/observations").select(
        "series_id", "date", "vintage_date", "value", "missing", "first_fetched_at",
        "frequency", "geo_fips")


def annual_measure_values(t: Tables, measure: str) -> DataFrame:
    """series_id, date, value of the catalog's annual series of one measure."""
    cur = series_current(t, [measure], "A")
    return cur.select("series_id", "date", "value")


def lag_calendar(spark: SparkSession, data_dir: str, measure: str = "POP", n: int = 9) -> DataFrame:
    """Value of each annual series exactly n calendar years earlier (a gap gives null)."""
    cur = annual_measure_values(Tables(spark, data_dir), measure)
    axis = month_day_axis("date")
    return cur.select("series_id", "date", "value",
                      prior("value", ["series_id"], axis, 10000 * n).alias("prior_value"))


def lag_positional(spark: SparkSession, data_dir: str, measure: str = "POP", n: int = 9) -> DataFrame:
    """Value of each annual series n rows earlier in date order (the row-counting lag)."""
    cur = annual_measure_values(Tables(spark, data_dir), measure)
    return cur.select("series_id", "date", "value",
                      positional_lag("value", ["series_id"], "date", n).alias("prior_value"))


def change_yoy(spark: SparkSession, data_dir: str, measure: str = "MHINC") -> DataFrame:
    """One-year relative change in percent of every annual series of a measure."""
    cur = annual_measure_values(Tables(spark, data_dir), measure)
    p = prior("value", ["series_id"], month_day_axis("date"), 10000)
    return cur.select("series_id", "date", "value", relative_change(F.col("value"), p).alias("change_pct"))


def change_multi_year(spark: SparkSession, data_dir: str, measure: str = "POP", n: int = 9) -> DataFrame:
    """Relative change over n calendar years, not annualised."""
    cur = annual_measure_values(Tables(spark, data_dir), measure)
    cur = cur.withColumn("prior", prior("value", ["series_id"], month_day_axis("date"), 10000 * n))
    return cur.select("series_id", "date", "value", "prior",
                      relative_change(F.col("value"), F.col("prior")).alias("change_pct"))


def claims_four_week_average(spark: SparkSession, data_dir: str, series_id: str = CLAIMS_SERIES) -> DataFrame:
    """Weekly claims with the mean of this and the three previous weeks.

    The series is filtered in the scan; after the reduction to current values
    it has one row per week, so its window holds a few thousand rows.
    """
    obs = _obs(Tables(spark, data_dir)).filter(F.col("series_id") == series_id)
    cur = current_values(obs)
    day = day_number("date")
    by = ["series_id"]
    w7, w14, w21 = (prior("value", by, day, k) for k in (7, 14, 21))
    avg = (F.col("value") + w7 + w14 + w21) / 4.0
    return cur.select("date", F.col("value").alias("claims"), avg.alias("avg_4wk"))


def resample_annual(spark: SparkSession, data_dir: str, min_observations: int = 12) -> DataFrame:
    """Monthly series averaged into calendar years; incomplete years stay empty."""
    cur = series_current(Tables(spark, data_dir), None, "M")
    return resample(cur.select("series_id", "date", "value"), min_observations)


PANEL_MEASURES = ("UNEMP", "LABF", "MHINC", "POVP", "POP")


def pivot_measures_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area and date with one column per annual measure.

    Two series of one measure for the same area make the job fail.
    """
    t = Tables(spark, data_dir)
    twice = (catalog_series(t, PANEL_MEASURES, "A").groupBy("measure", "geo_fips")
             .agg(F.count_distinct("series_id").alias("n")).filter("n > 1").first())
    if twice:
        raise ValueError(f"{twice['n']} series of {twice['measure']} for area {twice['geo_fips']}")
    cur = series_current(t, PANEL_MEASURES, "A")
    wide = strict_pivot(cur, ["geo_fips", "date"], "measure", "value", PANEL_MEASURES,
                        check_col="series_id")
    return wide.select("geo_fips", "date", *PANEL_MEASURES)


def observations_with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values with the series' measure, frequency, area and county name."""
    t = Tables(spark, data_dir)
    cur = current_values(_obs(t))
    cat = t.series_catalog.select("series_id", "measure", "frequency", "geo_fips")
    names = counties(t.county_codes).select(F.col("fips").alias("geo_fips"),
                                            F.col("name").alias("county_name"))
    return (cur.join(cat, "series_id", "left").join(names, "geo_fips", "left")
            .select("series_id", "date", "value", "measure", "frequency", "geo_fips", "county_name"))


def series_by_measure(spark: SparkSession, data_dir: str, measure: str = "UNEMP",
                      frequency: str = "A") -> DataFrame:
    """One measure's series for every county, with the county attached."""
    t = Tables(spark, data_dir)
    cur = series_current(t, [measure], frequency)
    c = counties(t.county_codes)
    return (cur.join(c, cur.geo_fips == c.fips)
            .select("fips", "name", "state", "series_id", "date", "value"))


def full_join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unemployed and labour force by (area, date) from a null-safe full outer join."""
    t = Tables(spark, data_dir)
    left = series_current(t, ["UNEMP"], "A").select("geo_fips", "date", F.col("value").alias("unemployed"))
    right = series_current(t, ["LABF"], "A").select("geo_fips", "date", F.col("value").alias("labor_force"))
    return null_safe_full_join(left, right, ["geo_fips", "date"])


def distinct_series_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series and series periods per measure and frequency.

    HyperLogLog++ sketches are merged map-side, so memory per group stays
    fixed however many rows a measure has.
    """
    t = Tables(spark, data_dir)
    obs = t.series_observations.select("series_id", "date")
    cat = t.series_catalog.select("series_id", "measure", "frequency")
    j = obs.join(cat, "series_id", "left")
    return (j.groupBy("measure", "frequency")
            .agg(F.approx_count_distinct("series_id", rsd).alias("series_count"),
                 F.approx_count_distinct(F.xxhash64("series_id", "date"), rsd).alias("period_count"),
                 F.count(F.lit(1)).alias("rows")))
