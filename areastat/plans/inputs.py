"""Typed extracts of the input tables that several jobs share.

Each function returns a lazy DataFrame; filters on stored columns (own_code,
year, date, series_id) reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.functions.values import parse_separated_number
from areastat.operators.reshape import sum_all
from areastat.operators.vintages import current_values
from areastat.sources.tables import Tables

# Survey variables of schooling, 18 and over (prefix S1501_C01_):
# numerator = high school or more, 18-24 (003 high school, 004 some college,
# 005 bachelor's) and 25+ (009 high school, 010 some college, 011 associate,
# 012 bachelor's, 013 graduate); denominator = persons 18-24 (001) and 25+ (006).
HS_VARIABLES = ("S1501_C01_003", "S1501_C01_004", "S1501_C01_005", "S1501_C01_009",
                "S1501_C01_010", "S1501_C01_011", "S1501_C01_012", "S1501_C01_013")
ADULT_VARIABLES = ("S1501_C01_001", "S1501_C01_006")
SCHOOLING_VARIABLES = ("S1501_C01_001", "S1501_C01_003", "S1501_C01_004", "S1501_C01_005",
                       "S1501_C01_006", "S1501_C01_009", "S1501_C01_010", "S1501_C01_011",
                       "S1501_C01_012", "S1501_C01_013")

# The regional GDP line of all industries.
GDP_ALL_INDUSTRIES = "CAGDP2-1"


OBS_COLUMNS = ["series_id", "date", "value", "vintage_date", "fetched_at"]


def _since(year: int) -> Column:
    return F.col("date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))


def current_of(t: Tables, row_filter: Column | None = None, selection: DataFrame | None = None,
               carry: tuple[str, ...] = (), annual: bool = False) -> DataFrame:
    """Current values of the series rows passing ``row_filter`` whose series are in
    ``selection`` (a small table keyed by series_id whose other columns are
    carried along).

    Saved rows are filtered (in the scan where the filter allows it) and joined
    to the selection before the reduction, so only the wanted series are
    shuffled.  When ``t.current`` holds an already reduced table it is read
    instead.  ``annual`` keeps periods dated 1 January and adds ``year``.
    """
    cond = row_filter
    if annual:
        jan1 = (F.month("date") == 1) & (F.dayofmonth("date") == 1)
        cond = jan1 if cond is None else cond & jan1
    if t.current is not None:
        rows = t.current.select(*OBS_COLUMNS)
        if cond is not None:
            rows = rows.filter(cond)
        if selection is not None:
            rows = rows.join(selection, "series_id")
        out = rows.select("series_id", "date", *carry, "value", "vintage_date", "fetched_at")
    else:
        obs = t.series_observations.select(*OBS_COLUMNS)
        if cond is not None:
            obs = obs.filter(cond)
        if selection is not None:
            # A computed join key, so that joined rows don't count as dealt by series: the
            # reduction then deals them by series and period, and a series with a large
            # share of all rows doesn't end in one task.
            chosen = selection.withColumnRenamed("series_id", "_chosen")
            obs = obs.join(chosen, F.concat("series_id", F.lit("")) == F.col("_chosen")).drop("_chosen")
        out = current_values(obs, carry)
    return out.withColumn("year", F.year("date")) if annual else out


def catalog_series(t: Tables, measures: Iterable[str] | None = None,
                   frequency: str | None = "A") -> DataFrame:
    """series_id, measure, geo_fips, frequency of the selected catalog rows."""
    c = t.series_catalog.select("series_id", "measure", "geo_fips", "frequency")
    if measures is not None:
        c = c.filter(F.col("measure").isin(list(measures)))
    if frequency is not None:
        c = c.filter(F.col("frequency") == frequency)
    return c


def annual_series_values(t: Tables, measures: Iterable[str], since_year: int | None = None,
                         frequency: str = "A") -> DataFrame:
    """Current values of the catalog's annual series of the given measures.

    Columns: series_id, measure, geo_fips, date, year, value, vintage_date,
    fetched_at.  The catalog selection is joined before the reduction, so
    only the selected series are shuffled.
    """
    sel = catalog_series(t, measures, frequency).select("series_id", "measure", "geo_fips")
    cond = _since(since_year) if since_year is not None else None
    return current_of(t, cond, sel, carry=("measure", "geo_fips"), annual=True)


def series_current(t: Tables, measures: Iterable[str] | None = None,
                   frequency: str | None = None) -> DataFrame:
    """Current values of all periods of the selected catalog series, with catalog attributes."""
    sel = catalog_series(t, measures, frequency)
    return current_of(t, None, sel, carry=("measure", "geo_fips", "frequency"))


def named_series_values(t: Tables, series_ids: Iterable[str], since_year: int | None = None,
                        annual_only: bool = True, until_year: int | None = None) -> DataFrame:
    """Current values of the listed series ids for periods from ``since_year``
    through ``until_year`` (the ids and the date range reach the scan as filters)."""
    cond = F.col("series_id").isin(list(series_ids))
    if since_year is not None:
        cond = cond & _since(since_year)
    if until_year is not None:
        cond = cond & (F.col("date") < F.make_date(F.lit(until_year + 1), F.lit(1), F.lit(1)))
    if annual_only:
        return current_of(t, cond, annual=True)
    return current_of(t, cond).withColumn("year", F.year("date"))


def employment_rows(t: Tables, own_code: int = 0, industry_code: str | None = "10",
                    since_year: int | None = None) -> DataFrame:
    """Employment file rows of one ownership (and industry), annual, text trimmed.

    Columns: area_fips, own_code, industry_code, year, disclosure_code,
    annual_avg_emplvl.  Repeats are kept.
    """
    e = t.employment_counts.filter(F.col("own_code") == own_code)
    if since_year is not None:
        e = e.filter(F.col("year") >= since_year)
    e = e.filter(F.upper(F.trim("qtr")) == "A")
    if industry_code is not None:
        e = e.filter(F.trim("industry_code") == industry_code)
    return e.select(F.trim("area_fips").alias("area_fips"), "own_code",
                    F.trim("industry_code").alias("industry_code"), "year",
                    "disclosure_code", "annual_avg_emplvl")


def employment_totals(t: Tables, since_year: int | None = None) -> DataFrame:
    """One row per (area_fips, year) of total employment (own 0, industry 10).

    Exact repeats collapse; differing rows keep the larger level (nulls last).
    """
    return (employment_rows(t, 0, "10", since_year)
            .groupBy("area_fips", "year").agg(F.max("annual_avg_emplvl").alias("annual_avg_emplvl")))


def survey_rows(t: Tables, since_year: int | None = None,
                variables: Iterable[str] | None = None) -> DataFrame:
    """Survey estimates with trimmed text and an integer year."""
    s = t.survey_estimates.select(F.trim("geoid").alias("geoid"),
                                  F.trim("year").try_cast("int").alias("year"),
                                  F.trim("variable").alias("variable"), "name",
                                  "estimate", "moe")
    if since_year is not None:
        s = s.filter(F.col("year") >= since_year)
    if variables is not None:
        s = s.filter(F.col("variable").isin(list(variables)))
    return s


def schooling_totals(columns: dict[str, Column]) -> tuple[Column, Column]:
    """(total_hsg, total_18up_pop) from per-variable estimate columns; any missing term gives null."""
    hsg = sum_all([columns[v] for v in HS_VARIABLES])
    adults = sum_all([columns[v] for v in ADULT_VARIABLES])
    return hsg, adults


def survey_components(t: Tables, since_year: int | None = None,
                      geo_filter: Column | None = None) -> DataFrame:
    """total_hsg and total_18up_pop per (geoid, year); one row per geography-year
    with any survey row.  Differing rows of one variable keep the larger estimate.
    """
    s = survey_rows(t, since_year)
    if geo_filter is not None:
        s = s.filter(geo_filter)
    per_var = {v: F.max(F.when(F.col("variable") == v, F.col("estimate"))) for v in SCHOOLING_VARIABLES}
    hsg, adults = schooling_totals(per_var)
    return s.groupBy("geoid", "year").agg(hsg.alias("total_hsg"), adults.alias("total_18up_pop"))


def regional_gdp(t: Tables, code: str = GDP_ALL_INDUSTRIES, since_year: int | None = None) -> DataFrame:
    """geo_fips, year, value (thousands) of one regional GDP line; markers give null."""
    g = t.gdp_regional.select(F.trim("Code").alias("code"), F.trim("GeoFips").alias("geo_fips"),
                              F.trim("TimePeriod").try_cast("int").alias("year"),
                              parse_separated_number("DataValue").alias("value"))
    g = g.filter(F.col("code") == code)
    if since_year is not None:
        g = g.filter(F.col("year") >= since_year)
    return g.drop("code")
