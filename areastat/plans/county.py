"""County and district indicators.

All county jobs share one plan shape:

1. a long table ``(fips, year, measure, item, check, value)`` is built from
   the sources the job needs (current annual series values, employment file
   rows, survey estimates, regional GDP) - a plain union, no joins;
2. it is joined to the county dimension (fips, name, state, district);
3. one hash aggregate pivots it to a wide panel keyed by county and year,
   with presence flags telling which sources had a row;
4. the panel is hash-partitioned once by (state, district), and every county
   lag, district-year aggregate and district lag then runs in that layout.

The panel is small next to its inputs (counties x years), so the only heavy
shuffle is the reduction of the raw series rows to current values.  A
district value counts only the counties that have a row of its measure that
year, so every indicator gives the same values alone or inside the combined
county table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import rate_percent, relative_change
from areastat.operators import districts as D
from areastat.operators.geography import county_dimension
from areastat.operators.reshape import strict_pivot, sum_all
from areastat.plans.inputs import (ADULT_VARIABLES, HS_VARIABLES, SCHOOLING_VARIABLES,
                                   annual_series_values, employment_rows, regional_gdp,
                                   survey_rows)
from areastat.sources.tables import Tables

SERIES_MEASURES = ("UNEMP", "LABF", "MHINC", "POVP", "POP")
# How many calendar years back each measure is compared.
LOOKBACK = {"POP": 9, "EMPLVL": 4}
FIRST_YEAR = 2017
EMPLOYMENT_SINCE = 2014
GDP_SINCE = 2017
PANEL_KEYS = ["state", "district", "fips", "name", "year"]


def county_long(t: Tables, measures: Sequence[str], first_year: int | None = FIRST_YEAR,
                employment_since: int | None = EMPLOYMENT_SINCE,
                gdp_since: int | None = GDP_SINCE,
                survey_since: int | None = None) -> DataFrame:
    """Long rows of the requested measures for every area code.

    ``measures`` may hold the series measures, ``EMPLVL``, ``GDP`` and
    ``SURVEY`` (all survey rows; ``item`` is the survey variable).  With
    ``first_year`` None the whole history of every source is read.
    """
    if first_year is None:
        employment_since = gdp_since = survey_since = None
    parts = []
    series = [m for m in measures if m in SERIES_MEASURES]
    none = F.lit(None).cast("string")
    if series:
        back = max(LOOKBACK.get(m, 1) for m in series)
        since = None if first_year is None else first_year - back
        sv = annual_series_values(t, series, since_year=since)
        parts.append(sv.select(F.col("geo_fips").alias("fips"), "year", "measure",
                               F.col("measure").alias("item"),
                               F.col("series_id").alias("check"), "value"))
    if "EMPLVL" in measures:
        e = employment_rows(t, 0, "10", employment_since)
        parts.append(e.select(F.col("area_fips").alias("fips"), "year",
                              F.lit("EMPLVL").alias("measure"), F.lit("EMPLVL").alias("item"),
                              none.alias("check"),
                              F.col("annual_avg_emplvl").cast("double").alias("value")))
    if "GDP" in measures:
        g = regional_gdp(t, since_year=gdp_since)
        parts.append(g.select(F.col("geo_fips").alias("fips"), "year",
                              F.lit("GDP").alias("measure"), F.lit("GDP").alias("item"),
                              none.alias("check"), "value"))
    if "SURVEY" in measures:
        since = survey_since
        if since is None and first_year is not None:
            since = first_year - 1
        s = survey_rows(t, since_year=since)
        parts.append(s.select(F.col("geoid").alias("fips"), "year",
                              F.lit("SURVEY").alias("measure"), F.col("variable").alias("item"),
                              none.alias("check"), F.col("estimate").alias("value")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long


def county_panel(t: Tables, measures: Sequence[str], first_year: int | None = FIRST_YEAR,
                 employment_since: int | None = EMPLOYMENT_SINCE,
                 gdp_since: int | None = GDP_SINCE) -> DataFrame:
    """Wide panel keyed by county and year.

    Columns: state, district, fips, name, year, one column per measure (the
    survey gives its schooling variables plus HSG and ADULTS) and
    ``has_<measure>`` flags.  The result is co-partitioned by district.
    """
    long = county_long(t, measures, first_year, employment_since, gdp_since)
    dims = county_dimension(t.county_codes, t.district_members)
    rows = long.join(dims, "fips")
    items = [m for m in measures if m != "SURVEY"]
    if "SURVEY" in measures:
        items += list(SCHOOLING_VARIABLES)
    flags = {f"has_{m}": F.max(F.col("measure") == F.lit(m)) for m in measures}
    wide = strict_pivot(rows, PANEL_KEYS, "item", "value", items, check_col="check",
                        extra_aggs=flags)
    wide = D.by_district(wide)
    if "SURVEY" in measures:
        wide = wide.withColumns({
            "HSG": sum_all([F.col(v) for v in HS_VARIABLES]),
            "ADULTS": sum_all([F.col(v) for v in ADULT_VARIABLES]),
        })
    return wide


def _date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.make_date("year", F.lit(1), F.lit(1)))


# ---- indicator column groups -------------------------------------------------
# Each indicator is declared as four sets of columns, applied in phases over
# all requested indicators at once: row values; district-year aggregates (one
# window partitioned by state, district and year); values of earlier years
# (one window per county, one per district, both ordered by year); changes.
# Declaring them this way lets Spark compute every indicator of the table
# with three window operators, whatever the number of indicators.


@dataclass(frozen=True)
class Indicator:
    rows: dict = field(default_factory=dict)          # name -> row expression
    district: dict = field(default_factory=dict)      # name -> district window expression
    county_prior: dict = field(default_factory=dict)  # name -> (column, years back)
    district_prior: dict = field(default_factory=dict)
    changes: dict = field(default_factory=dict)       # name -> (column, prior column, district?)


def _has(*measures: str):
    cond = F.col(f"has_{measures[0]}")
    for m in measures[1:]:
        cond = cond | F.col(f"has_{m}")
    return cond


def _population(col: str = "POP"):
    return F.rint(F.col(col) * 1000).cast("long")


def unemployment_indicator() -> Indicator:
    """County rate = unemployed / labour force; district rate = ratio of sums."""
    present = _has("UNEMP", "LABF")
    return Indicator(
        rows={"num_unemployed": F.col("UNEMP"), "clf": F.col("LABF"),
              "co_unemployment_rate": rate_percent("UNEMP", "LABF")},
        district={"add_ur": D.district_rate("UNEMP", "LABF", present)},
        county_prior={"_p_co_ur": ("co_unemployment_rate", 1)},
        district_prior={"_p_add_ur": ("add_ur", 1)},
        changes={"co_ur_chg": ("co_unemployment_rate", "_p_co_ur", False),
                 "add_ur_chg": ("add_ur", "_p_add_ur", True)})


def poverty_indicator() -> Indicator:
    """People in poverty over population (thousands scaled to persons, then summed)."""
    present = _has("POVP", "POP")
    return Indicator(
        rows={"ppl_pov": F.col("POVP"), "county_population": _population(),
              "co_percent_in_pov": rate_percent(F.col("POVP"), _population())},
        district={"add_percent_in_pov": rate_percent(D.district_sum("POVP", present),
                                                     D.district_sum(_population(), present))},
        county_prior={"_p_co_pov": ("co_percent_in_pov", 1)},
        district_prior={"_p_add_pov": ("add_percent_in_pov", 1)},
        changes={"co_pov_chg": ("co_percent_in_pov", "_p_co_pov", False),
                 "add_pov_chg": ("add_percent_in_pov", "_p_add_pov", True)})


def income_indicator() -> Indicator:
    """Median household income; the district value is an unweighted mean of
    county medians rounded to whole dollars (not a district median)."""
    return Indicator(
        rows={"household_income": F.col("MHINC")},
        district={"add_hhi": D.district_mean("MHINC", _has("MHINC"))},
        county_prior={"_p_hhi": ("household_income", 1)},
        district_prior={"_p_add_hhi": ("add_hhi", 1)},
        changes={"co_hhi_chg": ("household_income", "_p_hhi", False),
                 "add_hhi_chg": ("add_hhi", "_p_add_hhi", True)})


def education_indicator() -> Indicator:
    """Adults 18+ with high school or more over all adults 18+."""
    present = _has("SURVEY")
    return Indicator(
        rows={"total_hsg": F.col("HSG"), "total_18up_pop": F.col("ADULTS"),
              "co_hsg": rate_percent("HSG", "ADULTS")},
        district={"add_total_hsg": D.district_sum("HSG", present),
                  "add_total_18up": D.district_sum("ADULTS", present),
                  "add_hsg": rate_percent(D.district_sum("HSG", present),
                                          D.district_sum("ADULTS", present))},
        county_prior={"_p_co_hsg": ("co_hsg", 1)},
        district_prior={"_p_add_hsg": ("add_hsg", 1)},
        changes={"co_hsg_chg": ("co_hsg", "_p_co_hsg", False),
                 "add_hsg_chg": ("add_hsg", "_p_add_hsg", True)})


def employment_indicator(lag: int = 4) -> Indicator:
    """Average employment and its change over ``lag`` calendar years (the
    published "5-year" change compares with the level four years earlier)."""
    level = F.col("EMPLVL").cast("long")
    return Indicator(
        rows={"annual_avg_emplvl": level},
        district={"add_emp_lvl": D.district_sum(level, _has("EMPLVL"))},
        county_prior={"county_emp_lag_5yr": ("annual_avg_emplvl", lag)},
        district_prior={"_p_add_emp": ("add_emp_lvl", lag)},
        changes={"county_emp_5_yr_rounded": ("annual_avg_emplvl", "county_emp_lag_5yr", False),
                 "add_emp_chg_5_yr": ("add_emp_lvl", "_p_add_emp", True)})


def population_indicator(lag: int = 9) -> Indicator:
    """Population (thousands in the series) and its change over ``lag`` years
    (the published "10-year" change, taken on the values in thousands)."""
    return Indicator(
        rows={"county_population": _population()},
        district={"add_pop": D.district_sum(_population(), _has("POP"))},
        county_prior={"county_pop_lag_10yr": ("county_population", lag), "_p_pop": ("POP", lag)},
        district_prior={"_p_add_pop": ("add_pop", lag)},
        changes={"county_pop_change_10_yr_rounded": ("POP", "_p_pop", False),
                 "add_pop_change_10_yr_rounded": ("add_pop", "_p_add_pop", True)})


def gdp_indicator() -> Indicator:
    """GDP level (thousands), prior level and growth; district growth of the summed level."""
    return Indicator(
        rows={"county_gdp_level": F.col("GDP")},
        district={"add_gdp_level": D.district_sum("GDP", _has("GDP"))},
        county_prior={"county_gdp_lag": ("county_gdp_level", 1)},
        district_prior={"_p_add_gdp": ("add_gdp_level", 1)},
        changes={"county_gdp_growth": ("county_gdp_level", "county_gdp_lag", False),
                 "add_gdp_chg": ("add_gdp_level", "_p_add_gdp", True)})


def add_indicators(p: DataFrame, indicators: Sequence[Indicator]) -> DataFrame:
    """Apply the indicators to a district-partitioned panel in four phases."""
    merged = {k: {} for k in ("rows", "district", "county_prior", "district_prior", "changes")}
    for ind in indicators:
        for k in merged:
            merged[k].update(getattr(ind, k))
    p = p.withColumns(merged["rows"])
    p = p.withColumns(merged["district"])
    priors = {name: D.county_prior(c, n) for name, (c, n) in merged["county_prior"].items()}
    priors.update({name: D.district_prior(c, n) for name, (c, n) in merged["district_prior"].items()})
    p = p.withColumns(priors)
    changes = {}
    for name, (c, prior_col, district) in merged["changes"].items():
        chg = relative_change(F.col(c), F.col(prior_col))
        changes[name] = F.when(F.col("district").isNotNull(), chg) if district else chg
    return p.withColumns(changes)


def _finish(p: DataFrame, present, columns: list[str], first_year: int) -> DataFrame:
    return _date(p.filter(present & (F.col("year") >= first_year))).select(*columns)


IDS = ["state", "fips", "name", "district", "date"]


def unemployment_rate(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """Unemployment rate of every county and district by year, and its one-year change."""
    p = add_indicators(county_panel(Tables(spark, data_dir), ["UNEMP", "LABF"], first_year),
                       [unemployment_indicator()])
    return _finish(p, F.col("has_UNEMP") | F.col("has_LABF"),
                   IDS + ["num_unemployed", "clf", "co_unemployment_rate", "co_ur_chg",
                          "add_ur", "add_ur_chg"], first_year)


def poverty_rate(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """Share of people in poverty in every county and district, and its one-year change."""
    p = add_indicators(county_panel(Tables(spark, data_dir), ["POVP", "POP"], first_year),
                       [poverty_indicator()])
    return _finish(p, F.col("has_POVP") | F.col("has_POP"),
                   IDS + ["ppl_pov", "county_population", "co_percent_in_pov", "co_pov_chg",
                          "add_percent_in_pov", "add_pov_chg"], first_year)


def household_income(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """County median household income with its change, and the district mean of medians."""
    p = add_indicators(county_panel(Tables(spark, data_dir), ["MHINC"], first_year), [income_indicator()])
    return _finish(p, F.col("has_MHINC"),
                   IDS + ["household_income", "co_hhi_chg", "add_hhi", "add_hhi_chg"], first_year)


def education_attainment(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """Share of adults 18+ with at least high school, county and district, with its change."""
    p = add_indicators(county_panel(Tables(spark, data_dir), ["SURVEY"], first_year),
                       [education_indicator()])
    return _finish(p, F.col("has_SURVEY"),
                   IDS + ["total_hsg", "total_18up_pop", "co_hsg", "co_hsg_chg",
                          "add_total_hsg", "add_total_18up", "add_hsg", "add_hsg_chg"], first_year)


def employment_change(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR,
                      since_year: int = EMPLOYMENT_SINCE, lag: int = 4) -> DataFrame:
    """Average employment of counties and districts and its change over four calendar years."""
    p = add_indicators(county_panel(Tables(spark, data_dir), ["EMPLVL"], first_year,
                                    employment_since=since_year), [employment_indicator(lag)])
    return _finish(p, F.col("has_EMPLVL"),
                   IDS + ["annual_avg_emplvl", "county_emp_lag_5yr", "county_emp_5_yr_rounded",
                          "add_emp_lvl", "add_emp_chg_5_yr"], first_year)


def population_change(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR,
                      lag: int = 9) -> DataFrame:
    """Population of counties and districts and its change over nine calendar years."""
    p = add_indicators(county_panel(Tables(spark, data_dir), ["POP"], first_year),
                       [population_indicator(lag)])
    return _finish(p, F.col("has_POP"),
                   IDS + ["county_population", "county_pop_lag_10yr",
                          "county_pop_change_10_yr_rounded", "add_pop",
                          "add_pop_change_10_yr_rounded"], first_year)


def gdp_growth(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR,
               since_year: int = GDP_SINCE) -> DataFrame:
    """County and district GDP level and growth from the year before."""
    p = add_indicators(county_panel(Tables(spark, data_dir), ["GDP"], first_year, gdp_since=since_year),
                       [gdp_indicator()])
    return _finish(p, F.col("has_GDP"),
                   IDS + ["county_gdp_level", "county_gdp_lag", "county_gdp_growth",
                          "add_gdp_level", "add_gdp_chg"], first_year)


ALL_MEASURES = ["UNEMP", "LABF", "MHINC", "POVP", "POP", "EMPLVL", "GDP", "SURVEY"]

# Dashboard column order of the county table (43 columns).
COUNTY_TABLE_COLUMNS = [
    "date", "Name", "ADD", "FIPS", "State",
    "household_income", "num_unemployed", "clf", "ppl_pov",
    "county_population", "county_pop_change_10_yr_rounded", "county_pop_lag_10yr",
    "add_pop", "add_pop_change_10_yr_rounded",
    "total_hsg", "total_18up_pop",
    "county_emp_5_yr_rounded", "annual_avg_emplvl", "county_emp_lag_5yr",
    "add_emp_lvl", "add_emp_chg_5_yr",
    "county_gdp_level", "county_gdp_growth", "county_gdp_lag",
    "co_unemployment_rate", "co_percent_in_pov", "co_hsg",
    "co_hhi_chg", "co_ur_chg", "co_pov_chg", "co_hsg_chg",
    "add_hhi", "add_ur", "add_percent_in_pov",
    "add_total_hsg", "add_total_18up", "add_hsg", "add_gdp_level",
    "add_hhi_chg", "add_ur_chg", "add_pov_chg", "add_hsg_chg", "add_gdp_chg",
]


def full_county_panel(t: Tables, first_year: int = FIRST_YEAR) -> DataFrame:
    """The panel with every indicator group added (rows of any source)."""
    p = county_panel(t, ALL_MEASURES, first_year)
    return add_indicators(p, [income_indicator(), unemployment_indicator(), poverty_indicator(),
                              education_indicator(), employment_indicator(), population_indicator(),
                              gdp_indicator()])


def county_measures(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """The 43-column county table: every county with its district's values.

    One row per county and year from ``first_year`` on with a row in any
    source; each indicator group is null where its own inputs are missing.
    """
    return county_table(Tables(spark, data_dir), first_year)


def county_table(t: Tables, first_year: int = FIRST_YEAR) -> DataFrame:
    """The 43-column county table from the given inputs."""
    p = full_county_panel(t, first_year)
    p = _date(p.filter(F.col("year") >= first_year))
    p = p.withColumnsRenamed({"name": "Name", "district": "ADD", "fips": "FIPS", "state": "State"})
    return p.select(*COUNTY_TABLE_COLUMNS)


def district_measures(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """One row per district and year with the district totals, rates, mean income
    and their changes.  Counties without a district are left out."""
    p = full_county_panel(Tables(spark, data_dir), first_year)
    p = p.filter(F.col("district").isNotNull() & (F.col("year") >= first_year))
    cols = ["add_pop", "add_pop_change_10_yr_rounded", "add_emp_lvl", "add_emp_chg_5_yr",
            "add_hhi", "add_ur", "add_percent_in_pov", "add_total_hsg", "add_total_18up",
            "add_hsg", "add_gdp_level", "add_hhi_chg", "add_ur_chg", "add_pov_chg",
            "add_hsg_chg", "add_gdp_chg"]
    # District values repeat on each county row, so any row of the district-year holds them.
    out = (p.groupBy("state", "district", "year")
           .agg(F.count(F.lit(1)).alias("counties"), *[F.max(c).alias(c) for c in cols]))
    return _date(out).select("state", "district", "date", "counties", *cols)
