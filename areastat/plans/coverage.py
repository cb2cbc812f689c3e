"""Long county panel, source coverage and district-level views of county series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.functions.values import rate_percent, relative_change
from areastat.operators.geography import county_dimension
from areastat.operators.lags import prior
from areastat.plans.county import county_panel
from areastat.operators.reshape import resample_annual
from areastat.plans.inputs import annual_series_values, series_current
from areastat.sources.tables import Tables

# Measures of the long county panel: (measure, source, panel column, presence flag).
PANEL_MEASURES = (
    ("UNEMP", "series", "UNEMP", "has_UNEMP"),
    ("LABF", "series", "LABF", "has_LABF"),
    ("MHINC", "series", "MHINC", "has_MHINC"),
    ("POVP", "series", "POVP", "has_POVP"),
    ("POP", "series", "POP", "has_POP"),
    ("EMPLVL", "employment", "EMPLVL", "has_EMPLVL"),
    ("HSG", "survey", "HSG", "has_SURVEY"),
    ("ADULTS", "survey", "ADULTS", "has_SURVEY"),
    ("GDP", "gdp", "GDP", "has_GDP"),
)


def county_panel_rows(t: Tables) -> DataFrame:
    """state, fips, year, measure, source, value: every county measure of every year."""
    p = county_panel(t, ["UNEMP", "LABF", "MHINC", "POVP", "POP", "EMPLVL", "GDP", "SURVEY"],
                     first_year=None)
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(src).alias("source"),
                               F.col(c).cast("double").alias("value"), F.col(flag).alias("present"))
                      for m, src, c, flag in PANEL_MEASURES])
    long = p.select("state", "fips", "year", F.inline(cells))
    return long.filter(F.col("present")).drop("present")


def county_panel_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county measure from all four sources by year, in long form."""
    return county_panel_rows(Tables(spark, data_dir)).select("fips", "year", "measure", "source", "value")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties of each state with a row and with a usable value, per measure and year."""
    t = Tables(spark, data_dir)
    rows = county_panel_rows(t)
    per = (rows.groupBy("state", "measure", "year")
           .agg(F.count(F.lit(1)).alias("with_row"), F.count("value").alias("with_value")))
    sizes = (county_dimension(t.county_codes, t.district_members, strict=False)
             .groupBy("state").agg(F.count(F.lit(1)).alias("counties")))
    j = per.join(sizes, "state")
    return j.select("state", "measure", "year", "counties", "with_row", "with_value",
                    rate_percent("with_value", "counties").alias("coverage_pct"))


def county_series_rows(t: Tables, measures: list[str]) -> DataFrame:
    """Current annual values of county series with the county's state and district."""
    v = annual_series_values(t, measures)
    dims = county_dimension(t.county_codes, t.district_members, strict=False)
    return v.join(dims, v.geo_fips == dims.fips).select(
        "state", "district", "fips", "name", "measure", "series_id", "date", "year", "value")


def _complete_sum(c: str):
    """Sum that is null when any term is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def district_totals(spark: SparkSession, data_dir: str, measure: str = "LABF") -> DataFrame:
    """Each district's total of a county measure on every county row of the date."""
    rows = county_series_rows(Tables(spark, data_dir), [measure])
    w = Window.partitionBy("state", "district", "date")
    total = F.when(F.col("district").isNotNull() & (F.count("value").over(w) == F.count(F.lit(1)).over(w)),
                   F.sum("value").over(w))
    return rows.select("fips", "date", "state", "district", "value", total.alias("district_total"),
                       F.count(F.lit(1)).over(w).alias("district_counties"))


def district_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """District unemployment and poverty rates as ratios of summed county counts."""
    t = Tables(spark, data_dir)
    rows = county_series_rows(t, ["UNEMP", "LABF", "POVP", "POP"])
    rows = rows.filter(F.col("district").isNotNull())
    # One row per member county and date, one column per measure.
    per_county = (rows.groupBy("state", "district", "fips", "date")
                  .agg(*[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m)
                         for m in ("UNEMP", "LABF", "POVP", "POP")]))
    d = (per_county.groupBy("state", "district", "date")
         .agg(*[_complete_sum(m).alias(m) for m in ("UNEMP", "LABF", "POVP", "POP")]))
    return d.select("state", "district", "date",
                    rate_percent("UNEMP", "LABF").alias("unemployment_rate"),
                    rate_percent("POVP", F.col("POP") * 1000.0).alias("poverty_rate"))


def district_change(spark: SparkSession, data_dir: str, measure: str = "LABF", n: int = 1) -> DataFrame:
    """Change of a district total over n calendar years, over district-years."""
    rows = county_series_rows(Tables(spark, data_dir), [measure])
    rows = rows.filter(F.col("district").isNotNull())
    d = rows.groupBy("state", "district", "date", "year").agg(_complete_sum("value").alias("total"))
    d = d.withColumn("prior_total", prior("total", ["state", "district"], "year", n))
    return d.select("state", "district", "date", "total", "prior_total",
                    relative_change(F.col("total"), F.col("prior_total")).alias("change_pct"))


def district_median_income_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of county household incomes per district and year.

    ``percentile_approx`` keeps a bounded sketch per group and merges it
    map-side, so a large district never gathers its incomes in one place.
    """
    rows = county_series_rows(Tables(spark, data_dir), ["MHINC"])
    rows = rows.filter(F.col("district").isNotNull() & F.col("value").isNotNull())
    return (rows.groupBy("state", "district", "year")
            .agg(F.count("value").alias("n"),
                 F.percentile_approx("value", 0.5, accuracy).alias("median_income")))


def state_income_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of county household incomes per state and year."""
    rows = county_series_rows(Tables(spark, data_dir), ["MHINC"])
    rows = rows.filter(F.col("value").isNotNull())
    q = (rows.groupBy("state", "year")
         .agg(F.count("value").alias("n"),
              F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("_q")))
    return q.select("state", "year", "n", *[F.col("_q")[i].alias(f"p{k}") for i, k in enumerate((10, 50, 90))])


def frequency_reconciliation(spark: SparkSession, data_dir: str, min_months: int = 12) -> DataFrame:
    """Annual series values beside the mean of the same measure's monthly series.

    For every area and measure published both annually and monthly (county
    unemployed and labour force, state unemployment rates, ...), each year
    with an annual value and a monthly mean over ``min_months`` or more
    months gives the two values, their difference and the difference as a
    percent of the monthly mean.  Large differences flag releases that
    disagree before they reach the dashboard.
    """
    t = Tables(spark, data_dir)
    annual = (series_current(t, None, "A")
              .filter((F.month("date") == 1) & (F.dayofmonth("date") == 1))
              .select("geo_fips", "measure", F.year("date").alias("year"),
                      F.col("series_id").alias("annual_series_id"), F.col("value").alias("annual_value")))
    monthly = resample_annual(series_current(t, None, "M").select("series_id", "measure", "geo_fips",
                                                                  "date", "value"),
                              min_months, by=("series_id", "measure", "geo_fips"))
    monthly = monthly.select("geo_fips", "measure", F.year("date").alias("year"),
                             F.col("series_id").alias("monthly_series_id"),
                             F.col("annual_mean").alias("monthly_mean"), F.col("observations").alias("months"))
    j = annual.join(monthly, ["geo_fips", "measure", "year"]).filter(F.col("monthly_mean").isNotNull())
    diff = F.col("annual_value") - F.col("monthly_mean")
    return j.select("geo_fips", "measure", "year", "annual_series_id", "monthly_series_id", "annual_value",
                    "monthly_mean", "months", diff.alias("difference"),
                    rate_percent(diff, F.col("monthly_mean")).alias("difference_pct"))
