"""The 43-column county table agrees with each stand-alone indicator job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastat.plans import county

INDICATORS = {
    county.unemployment_rate: ["num_unemployed", "clf", "co_unemployment_rate", "co_ur_chg", "add_ur",
                               "add_ur_chg"],
    county.poverty_rate: ["ppl_pov", "county_population", "co_percent_in_pov", "co_pov_chg",
                          "add_percent_in_pov", "add_pov_chg"],
    county.household_income: ["household_income", "co_hhi_chg", "add_hhi", "add_hhi_chg"],
    county.education_attainment: ["total_hsg", "total_18up_pop", "co_hsg", "co_hsg_chg", "add_total_hsg",
                                  "add_total_18up", "add_hsg", "add_hsg_chg"],
    county.employment_change: ["annual_avg_emplvl", "county_emp_lag_5yr", "county_emp_5_yr_rounded",
                               "add_emp_lvl", "add_emp_chg_5_yr"],
    county.population_change: ["county_population", "county_pop_lag_10yr",
                               "county_pop_change_10_yr_rounded", "add_pop", "add_pop_change_10_yr_rounded"],
    county.gdp_growth: ["county_gdp_level", "county_gdp_lag", "county_gdp_growth", "add_gdp_level",
                        "add_gdp_chg"],
}


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    return county.county_measures(spark, odd_dir).cache()


def test_columns_and_keys(table):
    assert len(table.columns) == 43 and table.columns[:5] == ["date", "Name", "ADD", "FIPS", "State"]
    assert table.groupBy("FIPS", "date").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("job", list(INDICATORS), ids=lambda f: f.__name__)
def test_indicator_columns_match(spark, odd_dir, table, job):
    cols = INDICATORS[job]
    part = job(spark, odd_dir).alias("p")
    whole = table.alias("w")
    joined = part.join(whole, (F.col("p.fips") == F.col("w.FIPS")) & (F.col("p.date") == F.col("w.date")), "left")
    assert joined.filter(F.col("w.FIPS").isNull()).count() == 0
    for c in cols:
        differ = joined.filter(~F.col(f"p.{c}").eqNullSafe(F.col(f"w.{c}")))
        assert differ.count() == 0, c


def test_district_table_has_one_row_per_district_year(spark, odd_dir):
    d = county.district_measures(spark, odd_dir)
    assert d.filter(F.col("district").isNull()).count() == 0
    assert d.groupBy("state", "district", "date").count().filter("count > 1").count() == 0
