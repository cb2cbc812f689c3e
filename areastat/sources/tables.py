"""Declared schemas and readers for the stored input tables.

Every input is read with a declared ``StructType`` so a changed file never
changes a type silently, and so codes such as ``01001`` stay text.  Reads are
lazy: Catalyst prunes the columns a job does not use and pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from areastat.session import table_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


S, D, TS, I, L, DB = StringType, DateType, TimestampType, IntegerType, LongType, DoubleType

SCHEMAS: dict[str, StructType] = {
    # One row per published value of a series for a period, as saved.
    "series_observations": _schema(("series_id", S), ("date", D), ("value", S),
                                   ("vintage_date", D), ("fetched_at", TS),
                                   ("source_file", S)),
    # One row per series.
    "series_catalog": _schema(("series_id", S), ("title", S), ("measure", S),
                              ("geo_fips", S), ("frequency", S), ("units", S),
                              ("seasonal_adjustment", S), ("last_updated", TS),
                              ("notes", S)),
    "county_codes": _schema(("fips", S), ("name", S), ("state", S)),
    "county_abbrevs": _schema(("name", S), ("abbreviation", S), ("state", S)),
    "district_members": _schema(("state", S), ("name", S), ("district", S)),
    "employment_counts": _schema(("area_fips", S), ("own_code", I), ("industry_code", S),
                                 ("agglvl_code", I), ("size_code", I), ("year", I),
                                 ("qtr", S), ("disclosure_code", S),
                                 ("annual_avg_estabs", L), ("annual_avg_emplvl", L),
                                 ("total_annual_wages", L), ("annual_avg_wkly_wage", L),
                                 ("avg_annual_pay", L)),
    "survey_estimates": _schema(("year", S), ("geoid", S), ("name", S), ("variable", S),
                                ("estimate", DB), ("moe", DB)),
    "gdp_regional": _schema(("Code", S), ("GeoFips", S), ("GeoName", S), ("TimePeriod", S),
                            ("CL_UNIT", S), ("UNIT_MULT", S), ("DataValue", S),
                            ("NoteRef", S)),
    "gdp_national": _schema(("TableName", S), ("SeriesCode", S), ("LineNumber", S),
                            ("LineDescription", S), ("TimePeriod", S), ("METRIC_NAME", S),
                            ("CL_UNIT", S), ("UNIT_MULT", S), ("DataValue", S),
                            ("NoteRef", S)),
    "survey_variables": _schema(("name", S), ("label", S), ("concept", S)),
    # One row per request, with the answer as received.
    "series_responses": _schema(("source_file", S), ("series_id", S), ("fetched_at", TS), ("body", S)),
    "survey_responses": _schema(("source_file", S), ("year", S), ("fetched_at", TS), ("body", S)),
    "dataset_catalog": _schema(("dataset", S), ("table_name", S), ("description", S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).county_codes``.

    ``current`` may hold an already reduced current-values table (one row per
    series and period: series_id, date, value, vintage_date, fetched_at).  Jobs
    then read series values from it instead of reducing the saved rows again,
    which lets several jobs share one reduction of the series store.
    """

    def __init__(self, spark: SparkSession, data_dir: str, current: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.current = current

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
