"""Publishing the dashboard tables as one atomic release."""

from __future__ import annotations

from datetime import datetime, timezone
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from areastat.operators.vintages import current_values
from areastat.plans.areas import (NATION_ANNUAL, NATION_MONTHLY, national_table, state_series_ids,
                                  state_table, states)
from areastat.plans.county import county_table
from areastat.plans.inputs import OBS_COLUMNS, catalog_series
from areastat.session import new_run_folder, shared_dir
from areastat.sources.tables import Tables
from areastat.sources.sinks import (commit_release, latest_release, manifest_path, newest_release_view,
                                    release_table_path, table_folder, write_table)

def state_labels(abbreviation: str, name: str) -> dict[str, str]:
    """Dashboard labels of a state's table, in output order."""
    a = abbreviation.lower()
    return {
        "date": "date", "state": "Geo",
        "median_household_income": "Median Household Income",
        "unemployment_rate": "Unemployment Rate", "poverty_rate": "Poverty Rate",
        "hs_graduation_rate": "High School Graduation Rate",
        "pop_change_10yr": "10-yr Population Change",
        "hhi_chg": f"{a}_hhi_chg", "ur_chg": f"{a}_ur_chg", "pov_chg": f"{a}_pov_chg", "hsg_chg": f"{a}_hsg_chg",
        "avg_employment": f"{name} avg Employment", "emp_change_5yr": f"{name} 5-yr Employment Change",
        "gdp_thousands": "GDP in thousands", "gdp_growth": "GDP Growth",
    }


# The table that holds all states together.
ALL_STATES = state_labels("state", "State")

# Dashboard labels of the national table, in output order.
NATION_LABELS = {
    "date": "date", "name": "NAME",
    "us_median_household_income": "US Median Household Income",
    "us_unemployment_rate": "US Unemployment Rate", "us_poverty_rate": "US Poverty Rate",
    "us_pop_change_10yr": "US 10-yr Population Change",
    "us_hhi_chg": "us_hhi_chg", "us_ur_chg": "us_ur_chg", "us_pov_chg": "us_pov_chg",
    "total_hsg": "total_hsg", "total_18up_pop": "total_18up_pop", "us_hsg": "us_hsg",
    "us_emp_change_5yr": "US 5-yr Employment % Change",
    "us_gdp_thousands": "US GDP in thousands", "us_gdp_growth": "US GDP Growth",
    "us_hsg_chg": "us_hsg_chg",
}

MANIFEST_SCHEMA = StructType([StructField("table_name", StringType()),
                              StructField("row_count", LongType()),
                              StructField("column_count", IntegerType()),
                              StructField("folder", StringType())])


def shared_series(spark: SparkSession, data_dir: str) -> Tables:
    """Inputs whose series values are reduced once for all three tables.

    Every series the tables read is annual in the catalog, a published state
    series or one of the national series; the saved rows of those series are
    selected (a broadcast semi-join on a small id list), reduced to current
    values once and written to the shared folder.  The three tables then read the
    columns they need of that one reduction instead of each scanning and shuffling the store.
    """
    shared_dir(spark)
    t = Tables(spark, data_dir)
    nation_ids = spark.createDataFrame([(sid,) for _, sid in NATION_ANNUAL + NATION_MONTHLY],
                                       "series_id string")
    wanted = (catalog_series(t, None, "A").select("series_id")
              .unionByName(state_series_ids(t).select("series_id"))
              .unionByName(nation_ids).distinct())
    obs = t.series_observations.select(*OBS_COLUMNS).join(wanted, "series_id", "left_semi")
    folder = new_run_folder(spark, "shared_series")
    write_table(current_values(obs), folder)
    return Tables(spark, data_dir, current=spark.read.parquet(folder))


def dashboard_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three published tables with their dashboard column labels."""
    t = shared_series(spark, data_dir)
    state = state_table(t).withColumnsRenamed(ALL_STATES)
    nation = national_table(t).withColumnsRenamed(NATION_LABELS)
    return {"state": state, "nation": nation, "county": county_table(t)}


def release_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], views: str) -> DataFrame:
    """Write the tables as a new release (Parquet and CSV), which the catalog's views then show.

    Every table is written to folders no earlier run used.  Readers find the
    tables as the views ``<views>_<table>``, whose names never change and which
    look up the newest release in the manifest.  Writing the manifest, the last
    step, is what makes a release current, for all tables at once; a run that stops
    before it changes nothing.  Only a table that is new or has other columns than
    before gets its view afterwards, and shows its former release until then.
    Returns the manifest: one row per table with the rows and columns written.
    """
    release = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    rows = []
    for name, df in tables.items():
        folder = table_folder(name, df.columns)
        pq_path = release_table_path(root, folder, release)
        write_table(df, pq_path)
        written = spark.read.parquet(pq_path)
        write_table(written, release_table_path(root, folder, release, "csv"), fmt="csv")
        rows.append((name, written.count(), len(written.columns), folder))
    commit_release(spark, root, release, spark.createDataFrame(rows, MANIFEST_SCHEMA))
    for (name, _, _, folder), df in zip(rows, tables.values()):
        newest_release_view(spark, root, folder, df.columns, f"{views}_{name.lower()}")
    return _manifest(spark, root, release).select("table_name", "row_count", "column_count")


def _manifest(spark: SparkSession, root: str, release: str) -> DataFrame:
    with_release = StructType(MANIFEST_SCHEMA.fields + [StructField("release", StringType())])
    return spark.read.schema(with_release).json(manifest_path(root)).filter(F.col("release") == release)


def publish_measures(spark: SparkSession, data_dir: str, root: str | None = None,
                     views: str = "dashboard") -> DataFrame:
    """Publish the state, national and county tables; returns the release's manifest."""
    root = root or f"{shared_dir(spark)}/published"
    return release_tables(spark, root, dashboard_tables(spark, data_dir), views)


def state_names(t: Tables) -> dict[str, str]:
    """The name of every state in the county list by its abbreviation, as the latest survey gives it."""
    survey = (t.survey_estimates.filter(F.length(F.trim("geoid")) == 2)
              .groupBy(F.trim("geoid").alias("state_code"))
              .agg(F.max_by(F.trim("name"), F.trim("year").try_cast("int")).alias("name")))
    named = (states(t).join(survey, "state_code", "left").filter(F.col("state").isNotNull())
             .groupBy("state").agg(F.coalesce(F.min("name"), F.col("state")).alias("name")))
    return {r["state"]: r["name"] for r in named.orderBy("state").collect()}


def publish_measures_labels(spark: SparkSession, data_dir: str, root: str | None = None,
                            views: str = "labelled") -> DataFrame:
    """Publish one table per state, all states together and the nation; returns their columns' labels.

    The state table is computed once; each state's table is a part of it under
    the state's own labels.
    """
    root = root or f"{shared_dir(spark)}/published_labels"
    t = shared_series(spark, data_dir)
    folder = new_run_folder(spark, "state_measures")
    write_table(state_table(t), folder)
    every_state = spark.read.parquet(folder)
    labels = {abbreviation: state_labels(abbreviation, name) for abbreviation, name in state_names(t).items()}
    tables = {a: every_state.filter(F.col("state") == a).withColumnsRenamed(by_column) for a, by_column in labels.items()}
    tables |= {"state": every_state.withColumnsRenamed(ALL_STATES),
               "nation": national_table(t).withColumnsRenamed(NATION_LABELS)}
    release_tables(spark, root, tables, views)
    labels |= {"state": ALL_STATES, "nation": NATION_LABELS}
    rows = [(table, position, column, label) for table, by_column in labels.items()
            for position, (column, label) in enumerate(by_column.items(), 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, label string")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The named table of the current release under ``root``."""
    release = latest_release(spark, root)
    if release is None:
        raise FileNotFoundError(f"no release published under {root}")
    row = _manifest(spark, root, release).filter(F.col("table_name") == table).first()
    if row is None:
        raise KeyError(f"release {release} has no table {table}")
    return spark.read.parquet(release_table_path(root, row["folder"], release))
