"""County indicators added up to districts, states and the nation, and rated against the nation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.functions.values import exact_sum, rate_percent, ratio, round_half_even
from areastat.plans.county import education_attainment, household_income, poverty_rate, unemployment_rate
from areastat.plans.inputs import named_series_values
from areastat.sources.tables import Tables

AREA = ["state", "district", "fips"]

# Upper bounds of the share of counties that are at least as distressed.
LEVELS = {"distressed": 0.1, "at-risk": 0.25, "transitional": 0.75, "competitive": 0.9}


def roll_up(rows: DataFrame) -> DataFrame:
    """County rows (state, district, fips, date, indicator, part, whole) added up to four levels at once.

    One aggregate over grouping sets reads the counties once.  The level comes
    from the grouping itself, so the counties of a state that are in no
    district aren't taken for the state.  A county without part or whole is
    counted as missing and adds nothing; a district with such a county has no rate.
    """
    known = F.col("part").isNotNull() & F.col("whole").isNotNull()
    over = ["date", "indicator"]
    sets = [[*(F.col(c) for c in AREA[:k]), *map(F.col, over)] for k in range(len(AREA) + 1)]
    level = (F.when(F.grouping("state") == 1, "nation").when(F.grouping("district") == 1, "state")
             .when(F.grouping("fips") == 1, "district").otherwise("county"))
    sums = rows.groupingSets(sets, *AREA, *over).agg(
        level.alias("level"), F.count(F.lit(1)).alias("counties"), F.count_if(~known).alias("missing"),
        exact_sum(F.when(known, F.col("part"))).alias("part"), exact_sum(F.when(known, F.col("whole"))).alias("whole"))
    open_district = (F.col("level") == "district") & (F.col("missing") > 0)
    return sums.select("level", *AREA, *over, "counties", "missing", "part", "whole",
                       F.when(~open_district, rate_percent("part", "whole")).alias("rate"))


def indicator_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unemployment, poverty and schooling rates of the nation, states, districts and counties."""
    parts = {"unemployment": (unemployment_rate, "num_unemployed", "clf"),
             "poverty": (poverty_rate, "ppl_pov", "county_population"),
             "schooling": (education_attainment, "total_hsg", "total_18up_pop")}
    rows = [job(spark, data_dir).select(*AREA, "date", F.lit(name).alias("indicator"), F.col(part).cast("double").alias("part"),
                                        F.col(whole).cast("double").alias("whole"))
            for name, (job, part, whole) in parts.items()]
    return roll_up(reduce(DataFrame.unionByName, rows))


def rank_distress(rows: DataFrame) -> DataFrame:
    """``rows`` (with date and distress_index) with each county's rank among all of its year and its level.

    Counties are counted by index first.  The ranks come from these counts, so
    no task has to sort all counties of a year.
    """
    counts = rows.filter(F.col("distress_index").isNotNull()).groupBy("date", "distress_index").agg(F.count("*").alias("same"))
    down = Window.partitionBy("date").orderBy(F.desc("distress_index"))
    ranks = counts.select("date", "distress_index", (F.sum("same").over(down) - F.col("same") + 1).alias("distress_rank"),
                          F.sum("same").over(Window.partitionBy("date")).alias("all"))
    share = F.col("distress_rank") / F.col("all")
    level = reduce(lambda c, item: c.when(share <= item[1], item[0]), LEVELS.items(), F.when(share.isNull(), None))
    return (rows.join(ranks, ["date", "distress_index"], "left")
            .withColumn("level", level.otherwise("attainment")).drop("all"))


def county_distress_index(spark: SparkSession, data_dir: str, first_year: int = 2019) -> DataFrame:
    """Each county's unemployment, poverty and income against the nation's, their mean and its rank.

    Unemployment is averaged over three years.  A county that lacks one of the
    ratios has neither index nor rank.
    """
    jobs = {"unemployment": (unemployment_rate, "co_unemployment_rate", first_year - 2),
            "poverty": (poverty_rate, "co_percent_in_pov", first_year), "income": (household_income, "household_income", first_year)}
    long = reduce(DataFrame.unionByName, [
        job(spark, data_dir, since).select("state", "fips", "date", F.lit(name).alias("input"), F.col(c).cast("double").alias("value"))
        for name, (job, c, since) in jobs.items()])
    wide = long.groupBy("state", "fips", "date").agg(
        *[F.max(F.when(F.col("input") == name, F.col("value"))).alias(name) for name in jobs])
    three = Window.partitionBy("fips").orderBy(F.year("date")).rangeBetween(-2, 0)
    wide = wide.withColumn("unemployment", F.when(F.count("unemployment").over(three) == 3, F.avg("unemployment").over(three)))

    series = {"URATEUS000M": "us_unemployment", "POVRUS000A": "us_poverty", "MHINCUS000A": "us_income"}
    nation = named_series_values(Tables(spark, data_dir), series, first_year - 2, annual_only=False).groupBy("year").agg(
        *[exact_sum(F.when(F.col("series_id") == s, F.col("value"))).alias(c) for s, c in series.items()],
        F.count(F.when(F.col("series_id") == "URATEUS000M", F.col("value"))).alias("months"))
    # The nation has one row a year, so one task can hold them all.
    years = Window.partitionBy(F.lit(0)).orderBy("year").rangeBetween(-2, 0)
    nation = nation.withColumn("us_unemployment", ratio(F.sum("us_unemployment").over(years), F.sum("months").over(years)))

    ratios = {"unemployment_ratio": 100 * ratio("unemployment", "us_unemployment"),
              "poverty_ratio": 100 * ratio("poverty", "us_poverty"), "income_ratio": 100 * ratio("us_income", "income")}
    rows = (wide.withColumn("year", F.year("date")).filter(F.col("year") >= first_year).join(nation, "year", "left")
            .withColumns(ratios))
    mean = reduce(lambda a, b: a + b, map(F.col, ratios)) / 3
    return rank_distress(rows.withColumn("distress_index", round_half_even(mean, 2))).select(
        "state", "fips", "date", *ratios, "distress_index", "distress_rank", "level")
