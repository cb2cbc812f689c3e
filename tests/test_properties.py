"""Properties: order and partition independence, unique keys, district totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastat.operators.vintages import current_values, first_and_latest
from areastat.plans import county, coverage
from areastat.sources.tables import Tables

KEYS = {
    "current_series_values": ["series_id", "date"], "first_release_values": ["series_id", "date"],
    "series_as_of": ["series_id", "date"], "observations_with_area": ["series_id", "date"],
    "lag_calendar": ["series_id", "date"], "change_yoy": ["series_id", "date"],
    "resample_annual": ["series_id", "date"], "pivot_measures_wide": ["geo_fips", "date"],
    "claims_four_week_average": ["date"], "revision_summary": ["series_id"],
    "unemployment_rate": ["fips", "date"], "poverty_rate": ["fips", "date"],
    "household_income": ["fips", "date"], "education_attainment": ["fips", "date"],
    "employment_change": ["fips", "date"], "population_change": ["fips", "date"],
    "gdp_growth": ["fips", "date"], "state_measures": ["state", "date"], "national_measures": ["date"],
    "county_panel_long": ["fips", "year", "measure"], "source_coverage": ["state", "measure", "year"],
    "district_rates": ["state", "district", "date"], "district_change": ["state", "district", "date"],
    "employment_change_all_areas": ["area_fips", "year"], "industry_employment_change":
        ["fips", "industry_code", "year"], "education_components": ["geoid", "year"],
    "gdp_wide_by_period": ["GeoFips", "Code"], "employment_reconciliation": ["state_code", "year"],
    "series_ids_from_template": ["fips", "measure"], "indicator_rankings": ["fips", "date"],
    "county_wage_growth": ["fips", "date"],
}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reduction_ignores_row_order_and_partitions(spark, odd_dir):
    obs = Tables(spark, odd_dir).series_observations
    shuffled = obs.repartition(13).orderBy(F.rand(7))
    assert _same(current_values(obs, with_revisions=True), current_values(shuffled, with_revisions=True))
    assert _same(first_and_latest(obs), first_and_latest(shuffled.coalesce(3)))


def test_district_totals_are_sums_of_counties(spark, odd_dir):
    rows = coverage.district_totals(spark, odd_dir).filter(F.col("district").isNotNull())
    by_hand = (rows.groupBy("state", "district", "date")
               .agg(F.when(F.count("value") == F.count(F.lit(1)), F.sum("value")).alias("s"),
                    F.count(F.lit(1)).alias("n")))
    joined = rows.join(by_hand, ["state", "district", "date"])
    assert joined.filter(~F.col("district_total").eqNullSafe(F.col("s"))
                         | (F.col("district_counties") != F.col("n"))).count() == 0


def test_district_table_matches_county_rows(spark, odd_dir):
    d = county.district_measures(spark, odd_dir)
    c = county.county_measures(spark, odd_dir).filter(F.col("ADD").isNotNull())
    cols = [x for x in d.columns if x.startswith("add_")]
    per = c.select(F.col("State").alias("state"), F.col("ADD").alias("district"), "date", *cols).distinct()
    assert per.groupBy("state", "district", "date").count().filter("count > 1").count() == 0
    assert _same(per, d.select("state", "district", "date", *cols))


def test_tables_from_a_precomputed_reduction_match(spark, odd_dir):
    from areastat.plans import areas, series

    raw = Tables(spark, odd_dir)
    cur = series.current_series_table(raw).cache()
    shared = Tables(spark, odd_dir, current=cur)
    assert _same(county.county_table(shared), county.county_table(raw))
    assert _same(areas.state_table(shared), areas.state_table(raw))
    assert _same(areas.national_table(shared), areas.national_table(raw))
