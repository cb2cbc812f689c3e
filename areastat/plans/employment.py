"""Jobs over the annual employment file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import area_type, fill_template, is_county_code, is_state_code
from areastat.functions.values import numeric_code_between, relative_change
from areastat.operators.geography import counties
from areastat.operators.joins import self_join_all_columns as self_join
from areastat.operators.lags import absolute_change, prior
from areastat.plans.inputs import employment_rows, employment_totals
from areastat.session import new_run_folder
from areastat.sources.files import read_employment_csv
from areastat.sources.sinks import write_table
from areastat.sources.tables import Tables

# Path template of one saved employment file slice.
SLICE_TEMPLATE = "qcew/YEAR/QTR/industry/INDUSTRY.csv"


def typed_employment(t: Tables) -> DataFrame:
    """Typed rows of the stored employment table (see ``typed_employment_rows``)."""
    return typed_employment_rows(t.employment_counts)


def typed_employment_rows(e: DataFrame) -> DataFrame:
    """One row per (area_fips, own_code, industry_code, year, qtr), typed and trimmed.

    Differing rows of one key keep the one with the larger employment level
    (nulls last).  Suppressed rows keep their zeros.
    """
    disclosure = F.trim("disclosure_code")
    rows = e.select(F.trim("area_fips").alias("area_fips"), "own_code",
                    F.trim("industry_code").alias("industry_code"), "year",
                    F.upper(F.trim("qtr")).alias("qtr"),
                    F.when(disclosure == "", None).otherwise(disclosure).alias("disclosure_code"),
                    "annual_avg_estabs", "annual_avg_emplvl", "total_annual_wages")
    keys = ["area_fips", "own_code", "industry_code", "year", "qtr"]
    best = F.max(F.struct(F.col("annual_avg_emplvl"), F.col("annual_avg_estabs"),
                          F.col("total_annual_wages"), F.col("disclosure_code")))
    out = rows.groupBy(*keys).agg(best.alias("_b"))
    return out.select(*keys, "_b.disclosure_code", "_b.annual_avg_estabs", "_b.annual_avg_emplvl",
                      "_b.total_annual_wages",
                      area_type("area_fips", other="other").alias("area_type"))


def ingest_employment_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed employment table written partitioned by year."""
    target = output or new_run_folder(spark, "ingest_employment")
    write_table(typed_employment(Tables(spark, data_dir)), target, partition_by=["year"])
    return spark.read.parquet(target).select(
        "area_fips", "own_code", "industry_code", "year", "qtr", "disclosure_code",
        "annual_avg_estabs", "annual_avg_emplvl", "total_annual_wages", "area_type")


def ingest_employment_files(spark: SparkSession, paths: str | list[str],
                            output: str | None = None) -> DataFrame:
    """Typed employment table from saved CSV slices, read by header name with one
    space as null, written partitioned by year."""
    target = output or new_run_folder(spark, "ingest_employment")
    write_table(typed_employment_rows(read_employment_csv(spark, paths)), target, partition_by=["year"])
    return spark.read.parquet(target).select(
        "area_fips", "own_code", "industry_code", "year", "qtr", "disclosure_code",
        "annual_avg_estabs", "annual_avg_emplvl", "total_annual_wages", "area_type")


def change_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year difference in total employment of every area, in whole persons."""
    e = employment_totals(Tables(spark, data_dir))
    return e.select("area_fips", "year", F.col("annual_avg_emplvl").alias("emplvl"),
                    absolute_change("annual_avg_emplvl", ["area_fips"], "year", 1).alias("change_abs"))


def employment_change_all_areas(spark: SparkSession, data_dir: str, lag: int = 4) -> DataFrame:
    """Four-year employment change for counties, metro areas, states and the nation."""
    e = employment_totals(Tables(spark, data_dir))
    e = e.withColumn("emplvl_lag4", prior("annual_avg_emplvl", ["area_fips"], "year", lag))
    return e.select("area_fips", "year", area_type("area_fips").alias("area_type"),
                    F.col("annual_avg_emplvl").alias("emplvl"), "emplvl_lag4",
                    relative_change(F.col("annual_avg_emplvl"), F.col("emplvl_lag4")).alias("change_4yr"))


def code_range_filter(spark: SparkSession, data_dir: str, lo: int = 21001, hi: int = 21999) -> DataFrame:
    """Employment rows whose digit-only area code lies in [lo, hi]; repeats kept."""
    e = Tables(spark, data_dir).employment_counts
    return (e.filter(numeric_code_between("area_fips", lo, hi))
            .select("area_fips", "own_code", "industry_code", "year", "annual_avg_emplvl"))


def union_batches(spark: SparkSession, data_dir: str, first_year: int = 2014,
                  last_year: int = 2023) -> DataFrame:
    """The yearly total-employment slices appended by column name, repeats kept.

    The slices of one stored table are read with a single scan whose year
    range is pushed into Parquet; ``operators.reshape.union_by_name`` appends
    slices that come from separate files.
    """
    e = Tables(spark, data_dir).employment_counts
    e = e.filter(F.col("year").between(first_year, last_year) & (F.col("own_code") == 0)
                 & (F.trim("industry_code") == "10"))
    return e.select("area_fips", "own_code", "year", "annual_avg_emplvl")


def self_join_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """County employment rows joined to themselves on every column (k copies give k * k)."""
    e = Tables(spark, data_dir).employment_counts
    e = e.filter((F.col("own_code") == 0) & (F.trim("industry_code") == "10")
                 & (F.upper(F.trim("qtr")) == "A"))
    return self_join(e.select("area_fips", "year", "annual_avg_emplvl"))


def state_prefixes(t: Tables) -> DataFrame:
    """Two-digit state code -> state abbreviation, from the county list."""
    c = t.county_codes.select(F.substring(F.trim("fips"), 1, 2).alias("prefix"), "state")
    return c.groupBy("prefix").agg(F.min("state").alias("state_abbr"))


def area_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total employment rows of the nation and the states labelled with a geography name."""
    t = Tables(spark, data_dir)
    e = employment_totals(t)
    e = e.withColumn("prefix", F.when(is_state_code("area_fips"), F.substring("area_fips", 1, 2)))
    j = e.join(state_prefixes(t), "prefix", "left")
    geo = F.when(F.col("area_fips") == "US000", F.lit("United States")).otherwise(F.col("state_abbr"))
    return j.select("area_fips", "year", geo.alias("geography"), "annual_avg_emplvl")


def employment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's published employment beside the sum of its counties."""
    t = Tables(spark, data_dir)
    e = employment_rows(t, 0, "10")
    e = e.filter(is_state_code("area_fips") | is_county_code("area_fips"))
    # Exact repeats count once.
    e = e.select("area_fips", "year", F.trim("disclosure_code").alias("disclosure"),
                 "annual_avg_emplvl").distinct()
    state = is_state_code("area_fips")
    out = (e.groupBy(F.substring("area_fips", 1, 2).alias("state_code"), "year")
           .agg(F.max(F.when(state, F.col("annual_avg_emplvl"))).alias("state_emplvl"),
                F.count(F.when(~state, F.lit(1))).alias("counties"),
                F.count(F.when(~state & (F.col("disclosure") == "N"), F.lit(1))).alias("suppressed"),
                F.sum(F.when(~state, F.col("annual_avg_emplvl"))).alias("county_sum")))
    return out.select("state_code", "year", "state_emplvl", "counties", "suppressed", "county_sum",
                      (F.col("state_emplvl") - F.col("county_sum")).alias("difference"))


def industry_employment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private employment by county and industry with its one- and four-year change."""
    t = Tables(spark, data_dir)
    e = employment_rows(t, own_code=5, industry_code=None)
    e = (e.groupBy("area_fips", "industry_code", "year")
         .agg(F.max("annual_avg_emplvl").alias("emplvl"),
              F.max(F.coalesce(F.trim("disclosure_code") == "N", F.lit(False))).alias("suppressed")))
    c = counties(t.county_codes).select(F.col("fips").alias("area_fips"))
    e = e.join(c, "area_fips").withColumnRenamed("area_fips", "fips")
    by = ["fips", "industry_code"]

    def chg(n: int):
        p = prior("emplvl", by, "year", n)
        p_supp = prior(F.col("suppressed").cast("int"), by, "year", n)
        return F.when(~F.col("suppressed") & (p_supp == 0), relative_change(F.col("emplvl"), p))

    return e.select("fips", "industry_code", "year", "emplvl", "suppressed",
                    chg(1).alias("change_1yr"), chg(4).alias("change_4yr"))


def source_slice_manifest(spark: SparkSession, data_dir: str,
                          template: str = SLICE_TEMPLATE) -> DataFrame:
    """Saved employment file slices by year, period and industry, with path and size."""
    e = Tables(spark, data_dir).employment_counts
    s = e.select("year", F.lower(F.trim("qtr")).alias("qtr"),
                 F.trim("industry_code").alias("industry_code"), F.trim("area_fips").alias("area_fips"))
    out = (s.groupBy("year", "qtr", "industry_code")
           .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("area_fips").alias("areas")))
    path = fill_template(template, YEAR=F.col("year"), QTR=F.col("qtr"), INDUSTRY=F.col("industry_code"))
    return out.select("year", "qtr", "industry_code", path.alias("path"), "row_count", "areas")
