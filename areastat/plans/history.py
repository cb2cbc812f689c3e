"""How published figures came about: what each release of an input changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.functions.values import parse_number, rate_percent
from areastat.operators.geography import counties
from areastat.plans.inputs import OBS_COLUMNS, catalog_series
from areastat.sources.tables import Tables

INPUTS = {"UNEMP": "num_unemployed", "LABF": "clf"}


def rate_by_release(spark: SparkSession, data_dir: str, first_year: int = 2017) -> DataFrame:
    """Every county's unemployment rate after each release of the unemployed or the labour force.

    Both inputs' releases form one time line for each county and year.  On it each input keeps
    the value of its last release, so the periods in which values hold needn't be joined.
    """
    t = Tables(spark, data_dir)
    chosen = (catalog_series(t, INPUTS, "A").join(counties(t.county_codes).select(F.col("fips").alias("geo_fips")), "geo_fips")
              .select("series_id", "measure", F.col("geo_fips").alias("fips")))
    saved = t.series_observations.select(*OBS_COLUMNS).filter(
        (F.col("date") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1))) & (F.month("date") == 1) & (F.dayofmonth("date") == 1))
    releases = saved.join(chosen, "series_id").groupBy("fips", "date", F.col("vintage_date").alias("valid_from")).agg(
        *[F.max_by(parse_number("value"), F.when(F.col("measure") == m, F.col("fetched_at"))).alias(c) for m, c in INPUTS.items()],
        *[F.bool_or(F.col("measure") == m).alias(f"has_{c}") for m, c in INPUTS.items()])
    line = Window.partitionBy("fips", "date").orderBy("valid_from")
    # A released null replaces the value before it, so presence is carried and not the value alone.
    values = {c: F.last(F.when(F.col(f"has_{c}"), F.struct(c)), True).over(line)[c] for c in INPUTS.values()}
    return releases.select("fips", "date", "valid_from", F.lead("valid_from").over(line).alias("valid_to"),
                           *[v.alias(c) for c, v in values.items()]).withColumn(
        "unemployment_rate", rate_percent("num_unemployed", "clf"))
