"""The county dimension: code, name, state, series abbreviation and district.

Counties are matched to abbreviations and districts on (state, trimmed name),
never on the name alone, because names repeat across states.  The dimension
has one row per county; joins against it are left to the planner, which
broadcasts it while its size stays under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counties(county_codes: DataFrame) -> DataFrame:
    """county_codes with trimmed fips and name, one row per fips."""
    return (county_codes
            .select(F.trim("fips").alias("fips"), F.trim("name").alias("name"), F.col("state"))
            .groupBy("fips").agg(F.min(F.struct("name", "state")).alias("_c"))
            .select("fips", "_c.name", "_c.state"))


def district_lookup(district_members: DataFrame, strict: bool = True) -> DataFrame:
    """(state, name) -> district with trimmed names.

    A county listed under two different districts raises an error when
    ``strict``; otherwise the smallest district name is used.
    """
    m = district_members.select("state", F.trim("name").alias("name"), "district")
    g = m.groupBy("state", "name")
    if strict:
        district = (F.when(F.min("district") != F.max("district"),
                           F.raise_error(F.concat(F.lit("county listed in two districts: "),
                                                  F.col("state"), F.lit(" "), F.col("name"))))
                    .otherwise(F.min("district")))
    else:
        district = F.min("district")
    return g.agg(district.cast("string").alias("district"))


def abbreviation_lookup(county_abbrevs: DataFrame) -> DataFrame:
    """(state, trimmed name) -> series abbreviation."""
    return (county_abbrevs.select("state", F.trim("name").alias("name"), "abbreviation")
            .groupBy("state", "name").agg(F.min("abbreviation").alias("abbreviation")))


def county_dimension(county_codes: DataFrame, district_members: DataFrame,
                     county_abbrevs: DataFrame | None = None,
                     strict: bool = True) -> DataFrame:
    """fips, name, state, district (and abbreviation when abbreviations are given)."""
    dim = counties(county_codes).join(district_lookup(district_members, strict),
                                      ["state", "name"], "left")
    cols = ["fips", "name", "state", "district"]
    if county_abbrevs is not None:
        dim = dim.join(abbreviation_lookup(county_abbrevs), ["state", "name"], "left")
        cols.insert(3, "abbreviation")
    return dim.select(*cols)


def series_id_template(prefix: str, code, suffix: str):
    """prefix + code + suffix; a null code keeps the id null."""
    return F.concat(F.lit(prefix), code, F.lit(suffix))
