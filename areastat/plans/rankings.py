"""County wage growth and within-state rankings of the county indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.functions.values import rate_percent, relative_change
from areastat.operators import districts as D
from areastat.operators.geography import county_dimension
from areastat.plans.county import county_panel
from areastat.sources.tables import Tables

EARLIEST = 1900  # before any published period


def county_wage_growth(spark: SparkSession, data_dir: str, first_year: int = EARLIEST) -> DataFrame:
    """Average annual pay of every county (all industries, all owners) with its growth,
    and the district's pay per job as a ratio of summed wages to summed jobs.

    Suppressed county rows (disclosure N) show zeros in the file, so growth is
    null when either year is suppressed, and a district with a suppressed
    member gets no district value that year.
    """
    t = Tables(spark, data_dir)
    e = t.employment_counts.filter((F.col("own_code") == 0) & (F.trim("industry_code") == "10")
                                   & (F.upper(F.trim("qtr")) == "A") & (F.col("year") >= first_year - 1))
    e = (e.groupBy(F.trim("area_fips").alias("fips"), "year")
         .agg(F.max("avg_annual_pay").alias("avg_annual_pay"),
              F.max("total_annual_wages").alias("total_annual_wages"),
              F.max("annual_avg_emplvl").alias("annual_avg_emplvl"),
              F.max(F.coalesce(F.trim("disclosure_code") == "N", F.lit(False))).alias("suppressed")))
    dims = county_dimension(t.county_codes, t.district_members)
    p = D.by_district(e.join(dims, "fips"))
    usable = ~F.col("suppressed")
    p = p.withColumns({
        "wages_per_job": F.when(usable, F.try_divide(F.col("total_annual_wages").cast("double"),
                                                     F.col("annual_avg_emplvl").cast("double"))),
        "add_wages": D.district_sum(F.when(usable, F.col("total_annual_wages"))),
        "add_jobs": D.district_sum(F.when(usable, F.col("annual_avg_emplvl"))),
    })
    p = p.withColumn("add_pay_per_job", F.try_divide(F.col("add_wages").cast("double"),
                                                      F.col("add_jobs").cast("double")))
    p = p.withColumns({
        "_p_pay": D.county_prior("avg_annual_pay", 1),
        "_p_supp": D.county_prior(F.col("suppressed").cast("int"), 1),
        "_p_add": D.district_prior("add_pay_per_job", 1),
    })
    p = p.withColumns({
        "pay_growth": F.when(usable & (F.col("_p_supp") == 0),
                             relative_change(F.col("avg_annual_pay"), F.col("_p_pay"))),
        "add_pay_growth": F.when(F.col("district").isNotNull(),
                                 relative_change(F.col("add_pay_per_job"), F.col("_p_add"))),
    })
    p = p.filter(F.col("year") >= first_year).withColumn("date", F.make_date("year", F.lit(1), F.lit(1)))
    return p.select("state", "fips", "name", "district", "date", "avg_annual_pay", "total_annual_wages",
                    "annual_avg_emplvl", "suppressed", "wages_per_job", "pay_growth", "add_pay_per_job",
                    "add_pay_growth")


def _rank(value: str, ascending: bool):
    w = Window.partitionBy("state", "year").orderBy(
        F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last())
    return F.when(F.col(value).isNotNull(), F.rank().over(w))


def indicator_rankings(spark: SparkSession, data_dir: str, first_year: int = EARLIEST) -> DataFrame:
    """Rank of every county within its state each year: lowest unemployment rate,
    lowest poverty rate and highest median household income rank first (ties
    share a rank); counties without a value are not ranked.

    The ranking windows are partitioned by state and year, so each holds at
    most one row per county of the state.
    """
    p = county_panel(Tables(spark, data_dir), ["UNEMP", "LABF", "MHINC", "POVP", "POP"], first_year)
    p = p.filter(F.col("year") >= first_year).withColumns({
        "co_unemployment_rate": rate_percent("UNEMP", "LABF"),
        "co_percent_in_pov": rate_percent(F.col("POVP"), F.rint(F.col("POP") * 1000)),
        "household_income": F.col("MHINC"),
    })
    p = p.withColumns({
        "ur_rank": _rank("co_unemployment_rate", True),
        "pov_rank": _rank("co_percent_in_pov", True),
        "hhi_rank": _rank("household_income", False),
        "counties": F.count(F.lit(1)).over(Window.partitionBy("state", "year")),
    })
    return p.select("state", "fips", "name", F.make_date("year", F.lit(1), F.lit(1)).alias("date"),
                    "co_unemployment_rate", "ur_rank", "co_percent_in_pov", "pov_rank",
                    "household_income", "hhi_rank", "counties")
