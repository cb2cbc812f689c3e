"""State and national indicator tables.

Both are built like the county panel: a long union of the sources, one
pivot aggregate keyed by area and year, then calendar-year lags partitioned
by area (so a run over many states never mixes them or lands on one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import exact_mean, parse_separated_number, relative_change
from areastat.operators.lags import prior
from areastat.operators.reshape import strict_pivot
from areastat.plans.inputs import current_of, employment_totals, regional_gdp, survey_components
from areastat.session import new_run_folder
from areastat.sources.sinks import write_table
from areastat.sources.tables import Tables

FIRST_YEAR = 2017
EMPLOYMENT_SINCE = 2014
GDP_SINCE = 2017

# Published state series, by the two-digit state code SS: (column, prefix, suffix).
STATE_SERIES = (("median_household_income", "MHINC", "000A"),
                ("unemployment_rate", "URATE", "000A"),
                ("poverty_rate", "POVR", "000A"),
                ("hs_graduation_rate", "HSGR", "000A"))

STATE_COLUMNS = ["date", "state", "median_household_income", "unemployment_rate", "poverty_rate",
                 "hs_graduation_rate", "pop_change_10yr", "hhi_chg", "ur_chg", "pov_chg", "hsg_chg",
                 "avg_employment", "emp_change_5yr", "gdp_thousands", "gdp_growth"]


def states(t: Tables) -> DataFrame:
    """(state_code SS, state abbreviation ST) pairs from the county list."""
    return (t.county_codes.select(F.substring(F.trim("fips"), 1, 2).alias("state_code"), "state")
            .distinct())


def _since(year: int):
    return F.col("date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))


def state_series_ids(t: Tables) -> DataFrame:
    """state_code, state, item, series_id of the published state series."""
    ids = [F.struct(F.lit(col).alias("item"),
                    F.concat(F.lit(pre), F.col("state_code"), F.lit(suf)).alias("series_id"))
           for col, pre, suf in STATE_SERIES]
    ids.append(F.struct(F.lit("population").alias("item"),
                        F.concat(F.col("state"), F.lit("POP")).alias("series_id")))
    return states(t).select("state_code", "state", F.inline(F.array(*ids)))


def state_panel(t: Tables, first_year: int = FIRST_YEAR, employment_since: int = EMPLOYMENT_SINCE,
                gdp_since: int = GDP_SINCE) -> DataFrame:
    """state_code, state, year and one column per state input, from ``first_year - 9``."""
    st = states(t)
    series = current_of(t, _since(first_year - 9), state_series_ids(t),
                        carry=("state_code", "state", "item"), annual=True)
    none = F.lit(None).cast("string")
    parts = [series.select("state_code", "state", "year", "item", F.col("series_id").alias("check"),
                           "value")]
    emp = employment_totals(t, employment_since).filter(F.col("area_fips").rlike(r"^[0-9]{2}000$"))
    emp = emp.join(st, F.substring(emp.area_fips, 1, 2) == st.state_code)
    parts.append(emp.select("state_code", "state", "year", F.lit("avg_employment").alias("item"),
                            none.alias("check"), F.col("annual_avg_emplvl").cast("double").alias("value")))
    gdp = regional_gdp(t, since_year=gdp_since).filter(F.col("geo_fips").rlike(r"^[0-9]{2}000$"))
    gdp = gdp.join(st, F.substring(gdp.geo_fips, 1, 2) == st.state_code)
    parts.append(gdp.select("state_code", "state", "year", F.lit("gdp_thousands").alias("item"),
                            none.alias("check"), "value"))
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    items = [c for c, _, _ in STATE_SERIES] + ["population", "avg_employment", "gdp_thousands"]
    return strict_pivot(long, ["state_code", "state", "year"], "item", "value", items, check_col="check")


def state_measures(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR,
                   output: str | None = None) -> DataFrame:
    """Yearly indicator table of every state: published rates, population, employment, GDP.

    It is written to a new folder (``output`` or one below the shared folder) and read back.
    """
    target = output or new_run_folder(spark, "state_measures")
    write_table(state_table(Tables(spark, data_dir), first_year), target)
    return spark.read.parquet(target)


def state_table(t: Tables, first_year: int = FIRST_YEAR) -> DataFrame:
    """The state indicator table from the given inputs."""
    p = state_panel(t, first_year)
    by = ["state_code", "state"]

    def chg(c: str, n: int = 1):
        return relative_change(F.col(c), prior(c, by, "year", n))

    p = p.withColumns({
        "pop_change_10yr": chg("population", 9),
        "hhi_chg": chg("median_household_income"),
        "ur_chg": chg("unemployment_rate"),
        "pov_chg": chg("poverty_rate"),
        "hsg_chg": chg("hs_graduation_rate"),
        "emp_change_5yr": chg("avg_employment", 4),
        "gdp_growth": chg("gdp_thousands"),
    })
    p = p.filter(F.col("year") >= first_year).withColumns({
        "date": F.make_date("year", F.lit(1), F.lit(1)),
        "avg_employment": F.col("avg_employment").cast("long"),
    })
    return p.select(*STATE_COLUMNS)


# National series: annual levels and monthly series averaged over complete years.
NATION_ANNUAL = (("us_median_household_income", "MHINCUS000A"), ("us_poverty_rate", "POVRUS000A"))
NATION_MONTHLY = (("us_unemployment_rate", "URATEUS000M"), ("us_population", "POPUS000M"))
NATION_NAME = "United States"
NATION_GEOID = "1"
NATION_AREA = "US000"
GDP_LINE = "1"

NATION_COLUMNS = ["date", "name", "us_median_household_income", "us_unemployment_rate",
                  "us_poverty_rate", "us_pop_change_10yr", "us_hhi_chg", "us_ur_chg", "us_pov_chg",
                  "total_hsg", "total_18up_pop", "us_hsg", "us_emp_change_5yr", "us_gdp_thousands",
                  "us_gdp_growth", "us_hsg_chg"]


def national_gdp_line(t: Tables, line: str = GDP_LINE, since_year: int | None = GDP_SINCE) -> DataFrame:
    """year, value of one national accounts line (values not rescaled)."""
    g = t.gdp_national.select(F.trim("LineNumber").alias("line"),
                              F.trim("TimePeriod").try_cast("int").alias("year"),
                              parse_separated_number("DataValue").alias("value"))
    g = g.filter(F.col("line") == line)
    if since_year is not None:
        g = g.filter(F.col("year") >= since_year)
    return g.groupBy("year").agg(F.max("value").alias("value"))


def nation_panel(t: Tables, first_year: int = FIRST_YEAR, employment_since: int = EMPLOYMENT_SINCE,
                 gdp_since: int = GDP_SINCE) -> DataFrame:
    none = F.lit(None).cast("string")
    names = {sid: col for col, sid in NATION_ANNUAL + NATION_MONTHLY}
    item = F.create_map(*[x for sid, col in names.items() for x in (F.lit(sid), F.lit(col))])
    annual_ids = [sid for _, sid in NATION_ANNUAL]
    annual = current_of(t, F.col("series_id").isin(annual_ids) & _since(first_year - 9), annual=True)
    parts = [annual.select("year", item[F.col("series_id")].alias("item"),
                           F.col("series_id").alias("check"), "value")]
    monthly_ids = [sid for _, sid in NATION_MONTHLY]
    months = current_of(t, F.col("series_id").isin(monthly_ids) & _since(first_year - 9))
    yearly = (months.groupBy("series_id", F.year("date").alias("year"))
              .agg(F.count_distinct(F.when(F.col("value").isNotNull(), F.month("date"))).alias("n"),
                   F.count(F.lit(1)).alias("rows"), exact_mean("value").alias("mean")))
    parts.append(yearly.select("year", item[F.col("series_id")].alias("item"),
                               F.col("series_id").alias("check"),
                               F.when((F.col("n") == 12) & (F.col("rows") == 12), F.col("mean"))
                               .alias("value")))
    edu = survey_components(t, geo_filter=F.col("geoid") == NATION_GEOID)
    for c in ("total_hsg", "total_18up_pop"):
        parts.append(edu.select("year", F.lit(c).alias("item"), none.alias("check"),
                                F.col(c).alias("value")))
    emp = employment_totals(t, employment_since).filter(F.col("area_fips") == NATION_AREA)
    parts.append(emp.select("year", F.lit("employment").alias("item"), none.alias("check"),
                            F.col("annual_avg_emplvl").cast("double").alias("value")))
    gdp = national_gdp_line(t, since_year=gdp_since)
    parts.append(gdp.select("year", F.lit("us_gdp_thousands").alias("item"), none.alias("check"),
                            "value"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    items = [c for c, _ in NATION_ANNUAL + NATION_MONTHLY] + ["total_hsg", "total_18up_pop",
                                                               "employment", "us_gdp_thousands"]
    wide = strict_pivot(long.withColumn("name", F.lit(NATION_NAME)), ["name", "year"], "item",
                        "value", items, check_col="check")
    return wide


def national_measures(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR,
                      output: str | None = None) -> DataFrame:
    """Yearly national indicator table (income, unemployment, poverty, schooling share,
    population, employment and GDP with their changes).

    GDP is the national accounts value as published (millions), under the
    label the dashboard uses.  The table is written and read back as in ``state_measures``.
    """
    target = output or new_run_folder(spark, "national_measures")
    write_table(national_table(Tables(spark, data_dir), first_year), target)
    return spark.read.parquet(target)


def national_table(t: Tables, first_year: int = FIRST_YEAR) -> DataFrame:
    """The national indicator table from the given inputs."""
    p = nation_panel(t, first_year)
    by = ["name"]

    def chg(c: str, n: int = 1):
        return relative_change(F.col(c), prior(c, by, "year", n))

    p = p.withColumn("us_hsg", F.try_divide(100.0 * F.col("total_hsg"), F.col("total_18up_pop")))
    p = p.withColumns({
        "us_pop_change_10yr": chg("us_population", 9),
        "us_hhi_chg": chg("us_median_household_income"),
        "us_ur_chg": chg("us_unemployment_rate"),
        "us_pov_chg": chg("us_poverty_rate"),
        "us_emp_change_5yr": chg("employment", 4),
        "us_gdp_growth": chg("us_gdp_thousands"),
        "us_hsg_chg": chg("us_hsg"),
    })
    p = p.filter(F.col("year") >= first_year).withColumn("date", F.make_date("year", F.lit(1), F.lit(1)))
    return p.select(*NATION_COLUMNS)
