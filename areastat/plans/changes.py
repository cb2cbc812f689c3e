"""What changed in the county indicators between two days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import parse_number
from areastat.operators.geography import counties
from areastat.operators.reshape import strict_pivot
from areastat.operators.vintages import vintage_order
from areastat.plans.county import (FIRST_YEAR, income_indicator, population_indicator, poverty_indicator,
                                   unemployment_indicator)
from areastat.plans.inputs import OBS_COLUMNS, catalog_series
from areastat.sources.tables import Tables

MEASURES = ("MHINC", "UNEMP", "LABF", "POVP", "POP")
INDICATORS = ("household_income", "co_unemployment_rate", "co_percent_in_pov", "county_population")


def values_on_days(t: Tables, days: dict[str, str], first_year: int) -> DataFrame:
    """fips, year, measure, series_id, release, value: the annual series as published on each day.

    One reduction of the saved rows serves all days; ``release`` is the day's name.
    """
    published = {name: F.col("vintage_date") <= F.to_date(F.lit(day)) for name, day in days.items()}
    chosen = catalog_series(t, MEASURES).select(F.col("series_id").alias("_chosen"), "measure", "geo_fips")
    rows = (t.series_observations.select(*OBS_COLUMNS)
            .filter((F.col("date") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
                    & (F.month("date") == 1) & (F.dayofmonth("date") == 1)
                    & reduce(lambda a, b: a | b, published.values()))
            .join(chosen, F.concat("series_id", F.lit("")) == F.col("_chosen")))

    def latest(seen: Column) -> Column:
        return F.max_by(parse_number("value"), F.when(seen, vintage_order()))

    reduced = (rows.groupBy("series_id", "date", "measure", "geo_fips")
               .agg(*[latest(seen).alias(name) for name, seen in published.items()]))
    by_day = F.array(*[F.struct(F.lit(name).alias("release"), F.col(name).alias("value")) for name in days])
    return reduced.select(F.trim("geo_fips").alias("fips"), F.year("date").alias("year"), "measure", "series_id",
                          F.inline(by_day))


def indicator_release_changes(spark: SparkSession, data_dir: str, earlier: str = "2022-12-31",
                              later: str = "2024-12-31", first_year: int = FIRST_YEAR) -> DataFrame:
    """County indicators that are new, revised or withdrawn on the later day.

    Only the vintages published by a day count for it, whenever they were saved.
    """
    t = Tables(spark, data_dir)
    rows = values_on_days(t, {"before": earlier, "after": later}, first_year).join(counties(t.county_codes), "fips")
    wide = strict_pivot(rows, ["state", "fips", "year", "release"], "measure", "value", MEASURES, check_col="series_id")
    columns: dict[str, Column] = {}
    for indicator in (income_indicator(), unemployment_indicator(), poverty_indicator(), population_indicator()):
        columns.update(indicator.rows)
    named = F.array(*[F.struct(F.lit(name).alias("indicator"), columns[name].cast("double").alias("value"))
                      for name in INDICATORS])
    before, after = [F.max(F.when(F.col("release") == name, F.col("value"))).alias(name) for name in ("before", "after")]
    both = (wide.select("state", "fips", "year", "release", F.inline(named))
            .groupBy("state", "fips", "year", "indicator").agg(before, after)
            .filter(~F.col("before").eqNullSafe(F.col("after"))))
    change = (F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "withdrawn").otherwise("revised"))
    return both.select("state", "fips", F.make_date("year", F.lit(1), F.lit(1)).alias("date"), "indicator", "before",
                       "after", (F.col("after") - F.col("before")).alias("difference"), change.alias("change"))
