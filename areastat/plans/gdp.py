"""Jobs over the regional and national GDP accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import is_county_code, is_state_code, marker_flag
from areastat.functions.values import parse_separated_number, pct
from areastat.operators.reshape import strict_pivot
from areastat.plans.inputs import GDP_ALL_INDUSTRIES, regional_gdp
from areastat.session import new_run_folder
from areastat.sources.files import read_bea_responses
from areastat.sources.sinks import write_table
from areastat.sources.tables import Tables

WIDE_YEARS = tuple(range(2017, 2024))


def typed_regional_gdp(t: Tables) -> DataFrame:
    """Typed rows of the stored regional GDP table (see ``typed_regional_rows``)."""
    return typed_regional_rows(t.gdp_regional)


def typed_regional_rows(rows: DataFrame) -> DataFrame:
    """One row per (Code, GeoFips, TimePeriod), typed; markers kept as flags."""
    g = rows.select(F.trim("Code").alias("code"), F.trim("GeoFips").alias("geo_fips"),
                    F.trim("TimePeriod").alias("period"), F.trim("GeoName").alias("geo_name"),
                    F.trim("CL_UNIT").alias("cl_unit"), F.trim("UNIT_MULT").alias("unit_mult"),
                    F.trim("DataValue").alias("data_value"))
    keys = ["code", "geo_fips", "period"]
    best = F.max(F.struct("data_value", "unit_mult", "geo_name", "cl_unit"))
    g = g.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*")
    line = F.regexp_extract("code", r"^CAGDP2-([0-9]+)$", 1)
    return g.select("geo_fips",
                    F.when(line != "", line.cast("int")).alias("line"),
                    F.col("period").try_cast("int").alias("year"),
                    parse_separated_number("data_value").alias("value"),
                    marker_flag("data_value").alias("flag"),
                    F.col("unit_mult").try_cast("int").alias("unit_mult"),
                    F.regexp_replace("geo_name", r"\*$", "").alias("geo_name"),
                    "cl_unit")


def ingest_regional_gdp(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed regional GDP table."""
    target = output or new_run_folder(spark, "ingest_regional_gdp")
    write_table(typed_regional_gdp(Tables(spark, data_dir)), target)
    return spark.read.parquet(target).select("geo_fips", "line", "year", "value", "flag",
                                             "unit_mult", "geo_name", "cl_unit")


def typed_national_gdp(t: Tables) -> DataFrame:
    """Typed rows of the stored national accounts table (see ``typed_national_rows``)."""
    return typed_national_rows(t.gdp_national)


def typed_national_rows(rows: DataFrame) -> DataFrame:
    """One row per (table, line, year) of the national accounts; values not rescaled."""
    g = rows.select(F.trim("TableName").alias("table_name"),
                    F.trim("LineNumber").alias("line_text"),
                    F.trim("TimePeriod").alias("period"),
                    F.col("LineDescription").alias("description"),
                    F.trim("DataValue").alias("data_value"),
                    F.trim("UNIT_MULT").alias("unit_mult"))
    g = g.filter(F.col("period").rlike(r"^[0-9]{4}$"))
    keys = ["table_name", "line_text", "period"]
    best = F.max(F.struct("data_value", "description", "unit_mult"))
    g = g.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*")
    return g.select("table_name", F.col("line_text").try_cast("int").alias("line"),
                    F.col("period").cast("int").alias("year"), "description",
                    parse_separated_number("data_value").alias("value"),
                    F.col("unit_mult").try_cast("int").alias("unit_mult"))


def ingest_national_gdp(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed national accounts table."""
    target = output or new_run_folder(spark, "ingest_national_gdp")
    write_table(typed_national_gdp(Tables(spark, data_dir)), target)
    return spark.read.parquet(target).select("table_name", "line", "year", "description", "value",
                                             "unit_mult")


def ingest_regional_gdp_responses(spark: SparkSession, path: str, output: str | None = None,
                                  multi_line: bool = False) -> DataFrame:
    """Typed regional GDP table decoded from saved responses with a declared schema."""
    target = output or new_run_folder(spark, "ingest_regional_gdp")
    rows = read_bea_responses(spark, path, national=False, multi_line=multi_line)
    write_table(typed_regional_rows(rows), target)
    return spark.read.parquet(target).select("geo_fips", "line", "year", "value", "flag",
                                             "unit_mult", "geo_name", "cl_unit")


def ingest_national_gdp_responses(spark: SparkSession, path: str, output: str | None = None,
                                  multi_line: bool = False) -> DataFrame:
    """Typed national accounts table decoded from saved responses with a declared schema."""
    target = output or new_run_folder(spark, "ingest_national_gdp")
    rows = read_bea_responses(spark, path, national=True, multi_line=multi_line)
    write_table(typed_national_rows(rows), target)
    return spark.read.parquet(target).select("table_name", "line", "year", "description", "value",
                                             "unit_mult")


def gdp_wide_by_period(spark: SparkSession, data_dir: str, years: tuple[int, ...] = WIDE_YEARS) -> DataFrame:
    """Regional GDP with one column per year; differing rows of one cell fail the job."""
    g = Tables(spark, data_dir).gdp_regional
    g = g.select(F.trim("GeoFips").alias("GeoFips"), F.trim("Code").alias("Code"),
                 F.trim("TimePeriod").alias("period"), F.trim("DataValue").alias("raw"))
    g = g.filter(F.col("period").isin([str(y) for y in years]))
    g = g.withColumn("value", parse_separated_number("raw"))
    wide = strict_pivot(g, ["GeoFips", "Code"], "period", "value", [str(y) for y in years],
                        check_col="raw", aliases={str(y): f"DataValue_{y}" for y in years})
    return wide.select("GeoFips", "Code", *[f"DataValue_{y}" for y in years])


def gdp_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's GDP beside the sum of its counties' GDP."""
    g = regional_gdp(Tables(spark, data_dir), GDP_ALL_INDUSTRIES)
    g = g.filter(is_state_code("geo_fips") | is_county_code("geo_fips")).distinct()
    state = is_state_code("geo_fips")
    out = (g.groupBy(F.substring("geo_fips", 1, 2).alias("state_code"), "year")
           .agg(F.max(F.when(state, F.col("value"))).alias("state_gdp"),
                F.count(F.when(~state, F.lit(1))).alias("counties"),
                F.count(F.when(~state & F.col("value").isNull(), F.lit(1))).alias("marked"),
                F.sum(F.when(~state, F.col("value"))).alias("county_sum")))
    return out.select("state_code", "year", "state_gdp", "counties", "marked", "county_sum",
                      pct(F.try_divide(F.col("county_sum"), F.col("state_gdp"))).alias("share_pct"))
