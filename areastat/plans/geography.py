"""Jobs over the geography lookups and catalogs."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators.geography import abbreviation_lookup, counties, county_dimension, series_id_template
from areastat.session import new_run_folder
from areastat.sources.files import read_tab_file, read_whitespace_file
from areastat.sources.sinks import write_table
from areastat.sources.tables import Tables

# Series id templates of the county measures: (measure, prefix, suffix) around the county code.
COUNTY_SERIES_TEMPLATES = (("MHINC", "MHINC", "A"), ("UNEMP", "UNEMP", "A"),
                           ("LABF", "LABF", "A"), ("POVP", "POVP", "A"))


def geography_dimension(t: Tables) -> DataFrame:
    """The dimension from the stored lookup tables (see ``dimension_from``)."""
    return dimension_from(t.county_codes, t.district_members, t.county_abbrevs)


def dimension_from(county_codes: DataFrame, district_members: DataFrame,
                   county_abbrevs: DataFrame) -> DataFrame:
    """fips, name, state, abbreviation, district, population_series_id for every county."""
    dim = county_dimension(county_codes, district_members, county_abbrevs, strict=True)
    pop_id = F.concat(F.col("state"), F.col("abbreviation"), F.lit("POP"))
    return dim.select("fips", "name", "state", "abbreviation", "district",
                      pop_id.alias("population_series_id"))


def build_geography_dimension(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The county dimension, written as a table.  A county in two districts fails the job."""
    target = output or new_run_folder(spark, "geography_dimension")
    write_table(geography_dimension(Tables(spark, data_dir)), target)
    return spark.read.parquet(target).select("fips", "name", "state", "abbreviation", "district",
                                             "population_series_id")


def build_geography_dimension_from_files(spark: SparkSession, codes_path: str, abbrevs_path: str,
                                         district_members: DataFrame,
                                         output: str | None = None) -> DataFrame:
    """The county dimension from the tab-separated county list and the
    whitespace-separated abbreviation list (outer spaces trimmed), written as a table."""
    codes = read_tab_file(spark, codes_path).select("fips", "name", "state")
    abbrevs = read_whitespace_file(spark, abbrevs_path, ["name", "abbreviation", "state"]).select(
        F.trim("name").alias("name"), F.trim("abbreviation").alias("abbreviation"),
        F.trim("state").alias("state"))
    target = output or new_run_folder(spark, "geography_dimension")
    write_table(dimension_from(codes, district_members, abbrevs), target)
    return spark.read.parquet(target).select("fips", "name", "state", "abbreviation", "district",
                                             "population_series_id")


def district_membership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties in no district, unknown district members, counties in two districts."""
    t = Tables(spark, data_dir)
    c = t.county_codes.select("state", F.trim("name").alias("name")).distinct()
    m = t.district_members.select("state", F.trim("name").alias("name"), "district").distinct()
    none = F.lit(None).cast("string")
    no_district = (c.join(m, ["state", "name"], "left_anti")
                   .select(F.lit("no_district").alias("kind"), "state", "name", none.alias("district")))
    unknown = (m.join(c, ["state", "name"], "left_anti")
               .select(F.lit("unknown_member").alias("kind"), "state", "name", "district"))
    matched = m.join(c, ["state", "name"], "left_semi")
    multi = (matched.groupBy("state", "name")
             .agg(F.count_distinct("district").alias("n"), F.collect_set("district").alias("ds"))
             .filter(F.col("n") > 1)
             .select(F.lit("multiple_districts").alias("kind"), "state", "name",
                     F.explode("ds").alias("district")))
    return no_district.unionByName(unknown).unionByName(multi)


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """County names used in more than one state."""
    c = Tables(spark, data_dir).county_codes.select(F.trim("name").alias("name"), "state")
    return (c.groupBy("name")
            .agg(F.count_distinct("state").alias("states"),
                 F.sort_array(F.collect_set("state")).alias("state_list"))
            .filter(F.col("states") > 1))


def series_ids_from_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's series ids from the code templates, flagged when in the catalog.

    The five ids of a county come from one generator over its row, not from a
    join with a list of measures.
    """
    t = Tables(spark, data_dir)
    c = t.county_codes.select(F.trim("fips").alias("fips"), F.trim("name").alias("name"), "state")
    c = c.join(abbreviation_lookup(t.county_abbrevs), ["state", "name"], "left")
    ids = [F.struct(F.lit(m).alias("measure"), series_id_template(pre, F.col("fips"), suf).alias("series_id"))
           for m, pre, suf in COUNTY_SERIES_TEMPLATES]
    ids.append(F.struct(F.lit("POP").alias("measure"),
                        F.concat(F.col("state"), F.col("abbreviation"), F.lit("POP")).alias("series_id")))
    gen = c.select("fips", F.inline(F.array(*ids)))
    cat = t.series_catalog.select("series_id", F.lit(True).alias("_in")).distinct()
    return (gen.join(cat, "series_id", "left")
            .select("fips", "measure", "series_id", F.coalesce("_in", F.lit(False)).alias("in_catalog")))


def catalog_search(spark: SparkSession, data_dir: str, term: str = "GDP") -> DataFrame:
    """Datasets whose table name or description contains ``term``, ignoring case.

    The term is plain text, not a pattern; its outer spaces are removed.
    """
    d = Tables(spark, data_dir).dataset_catalog
    needle = F.lower(F.lit(term.strip()))
    hit = F.lower("description").contains(needle) | F.lower("table_name").contains(needle)
    return d.filter(hit).select("dataset", "table_name", "description")


def composed_names(df: DataFrame, name: str, out: str) -> DataFrame:
    """``df`` with ``out``, the name in lower case and composed form, so that one letter is one character."""
    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return df.withColumn(out, F.lower(composed(name)))


def county_name_suggestions(spark: SparkSession, data_dir: str, most: int = 2) -> DataFrame:
    """Counties that a name in the district or abbreviation list may mean, if it matches none of its state.

    Suggested are all counties of the state at most ``most`` edits away, counted in characters
    whatever their case; a name without any has one row without a suggestion.
    """
    t = Tables(spark, data_dir)
    known = counties(t.county_codes)
    lists = {"district_members": t.district_members, "county_abbrevs": t.county_abbrevs}
    names = reduce(DataFrame.union, [df.select(F.lit(source).alias("source"), "state", F.trim("name").alias("name"))
                                     for source, df in lists.items()]).distinct()
    unknown = names.join(known.select("state", "name"), ["state", "name"], "left_anti").select("source", "state", "name")
    options = composed_names(known.select("state", F.col("fips").alias("suggested_fips"), F.col("name").alias("suggested_name")),
                             "suggested_name", "_right")
    # Only counties of the same state are compared, a few hundred at most for each name.
    near = (composed_names(unknown, "name", "_wrong").join(options, "state")
            .withColumn("distance", F.levenshtein("_wrong", "_right", most)).filter("distance >= 0"))
    return unknown.join(near.drop("_wrong", "_right"), ["source", "state", "name"], "left").select(
        "source", "state", "name", "suggested_fips", "suggested_name", "distance")
