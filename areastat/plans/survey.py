"""Jobs over the five-year survey estimates and its variable list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.functions.values import pct, split_part
from areastat.operators.geography import counties
from areastat.operators.lags import prior
from areastat.operators.reshape import sum_all
from areastat.plans.inputs import ADULT_VARIABLES, HS_VARIABLES, SCHOOLING_VARIABLES, survey_components, survey_rows
from areastat.session import new_run_folder
from areastat.sources.sinks import write_table
from areastat.sources.tables import Tables

LEVELS = 9


def typed_survey(t: Tables) -> DataFrame:
    """One row per (geoid, year, variable); the row with the larger estimate is kept.

    Negative margins are annotation codes and become null.
    """
    s = t.survey_estimates.select(F.trim("geoid").alias("geoid"),
                                  F.trim("year").try_cast("int").alias("year"),
                                  F.trim("variable").alias("variable"),
                                  F.trim("name").alias("name"), "estimate",
                                  F.when(F.col("moe") >= 0, F.col("moe")).alias("moe"))
    keys = ["geoid", "year", "variable"]
    best = F.max(F.struct(F.col("estimate"), F.col("moe"), F.col("name")))
    level = (F.when(F.col("geoid") == "1", F.lit("nation"))
             .when(F.col("geoid").rlike(r"^[0-9]{2}$"), F.lit("state"))
             .when(F.col("geoid").rlike(r"^[0-9]{5}$"), F.lit("county"))
             .otherwise(F.lit("other")))
    return (s.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, "_b.name", "_b.estimate", "_b.moe", level.alias("level")))


def ingest_survey_estimates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed survey table written partitioned by year."""
    target = output or new_run_folder(spark, "ingest_survey")
    write_table(typed_survey(Tables(spark, data_dir)), target, partition_by=["year"])
    return spark.read.parquet(target).select("geoid", "year", "variable", "name", "estimate",
                                             "moe", "level")


def education_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults with high school or more and all adults per area and year."""
    return survey_components(Tables(spark, data_dir)).select("geoid", "year", "total_hsg",
                                                              "total_18up_pop")


def county_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey area names split at the comma, with the county word stripped."""
    s = Tables(spark, data_dir).survey_estimates.select("geoid", "name").distinct()
    county = F.regexp_replace(F.substring_index("name", ",", 1), " County", "")
    state = split_part("name", ",", 1)
    return s.select("geoid", "name", county.alias("county_part"), state.alias("state_part"))


def union_tagged_years(spark: SparkSession, data_dir: str, first_year: int = 2015,
                       last_year: int = 2023) -> DataFrame:
    """Schooling-variable rows of each survey year, tagged with the pull year."""
    s = Tables(spark, data_dir).survey_estimates
    year = F.trim("year").try_cast("int")
    s = s.filter(F.col("variable").isin(list(SCHOOLING_VARIABLES)) & year.between(first_year, last_year))
    return s.select(year.cast("string").alias("tag"), "geoid", "name", "variable", "estimate", "moe")


def national_education_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nation and state share of adults with at least high school, unrounded."""
    t = Tables(spark, data_dir)
    c = survey_components(t, geo_filter=(F.col("geoid") == "1") | F.col("geoid").rlike(r"^[0-9]{2}$"))
    c = c.withColumn("hsg_share", F.try_divide(100.0 * F.col("total_hsg"), F.col("total_18up_pop")))
    p = prior("hsg_share", ["geoid"], "year", 1)
    return c.select("geoid", "year", "total_hsg", "total_18up_pop", "hsg_share",
                    pct(F.try_divide(F.col("hsg_share") - p, p)).alias("hsg_chg"))


def variable_catalog_levels(spark: SparkSession, data_dir: str, pattern: str = "S1501") -> DataFrame:
    """Survey variables whose name contains ``pattern``, labels split into nine levels."""
    v = Tables(spark, data_dir).survey_variables.filter(F.col("name").contains(pattern))
    parts = F.split(F.col("label"), "!!", -1)
    return v.select("name", "label", *[F.get(parts, i).alias(f"level_{i + 1}") for i in range(LEVELS)])


def schooling_change_significance(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Share of adults with high school or more in every county, with margins, and whether its change exceeds them.

    The change is over ``years`` calendar years.  A result is null if an estimate or margin it needs is
    missing; negative margins are markers and count as missing.
    """
    t = Tables(spark, data_dir)
    cells = survey_rows(t).join(counties(t.county_codes).select(F.col("fips").alias("geoid")), "geoid")

    def total(variables: tuple[str, ...]) -> tuple[Column, Column]:
        """The sum of the variables' estimates and its margin."""
        terms = [(F.max(F.when(F.col("variable") == v, F.col("estimate"))),
                  F.max(F.when((F.col("variable") == v) & (F.col("moe") >= 0), F.col("moe")))) for v in variables]
        return sum_all([e for e, _ in terms]), F.sqrt(sum_all([m * m for _, m in terms]))

    (schooled, schooled_moe), (adults, adults_moe) = total(HS_VARIABLES), total(ADULT_VARIABLES)
    shares = cells.groupBy(F.col("geoid").alias("fips"), "year").agg(
        schooled.alias("n"), schooled_moe.alias("n_moe"), adults.alias("d"), adults_moe.alias("d_moe")).withColumn("p", F.try_divide("n", "d"))
    rest = F.col("n_moe") ** 2 - F.col("p") ** 2 * F.col("d_moe") ** 2
    # Where the difference is negative, the margin of a ratio takes the sum instead.
    margin = F.sqrt(F.when(rest >= 0, rest).otherwise(F.col("n_moe") ** 2 + F.col("p") ** 2 * F.col("d_moe") ** 2))
    before = Window.partitionBy("fips").orderBy("year").rangeBetween(-years, -years)
    return (shares.select("fips", "year", (100 * F.col("p")).alias("hsg_share"), F.try_divide(100 * margin, F.col("d")).alias("share_moe"))
            .withColumn("change", F.col("hsg_share") - F.max("hsg_share").over(before))
            .withColumn("change_moe", F.sqrt(F.col("share_moe") ** 2 + F.max("share_moe").over(before) ** 2))
            .withColumn("significant", F.abs("change") > F.col("change_moe")))
