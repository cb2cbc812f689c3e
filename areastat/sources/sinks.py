"""Writing tables and publishing releases.

Writes go to folders that the run has not used before, so nothing that
exists is overwritten or removed.  A release becomes visible only when its
manifest is written, after every table of it is complete; readers and views pick
the newest release with a manifest, so all tables change with that one write and
a failed run leaves the previous release readable and whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write a table to a new folder; fails rather than replace an existing one."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)


def write_csv(df: DataFrame, path: str) -> None:
    write_table(df, path, fmt="csv")


def read_records(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """JSON records below ``path``, or None if nothing was ever written there.

    Any other failure to read is raised: taking it for an empty table would
    drop what the records name.
    """
    reader = spark.read.option("recursiveFileLookup", schema is not None)
    try:
        return (reader.schema(schema) if schema else reader).json(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


MANIFEST = "releases"


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/{MANIFEST}"


def commit_release(spark: SparkSession, root: str, release: str, rows: DataFrame) -> None:
    """Make a release visible by writing its manifest rows (one per table)."""
    write_table(rows.coalesce(1), f"{manifest_path(root)}/release={release}", fmt="json")


def latest_release(spark: SparkSession, root: str) -> str | None:
    """Name of the newest committed release under ``root``, or None."""
    m = read_records(spark, manifest_path(root))
    if m is None:
        return None
    row = m.agg(F.max("release").alias("r")).first()
    return row["r"] if row else None


def table_folder(table: str, columns: Sequence[str]) -> str:
    """Folder name of all releases of a table with these columns; other columns give another folder."""
    return f"{table}-{hashlib.md5(chr(10).join(columns).encode()).hexdigest()[:8]}"


def release_table_path(root: str, folder: str, release: str | None = None, fmt: str = "parquet") -> str:
    """Where a table's releases are, or one of them."""
    path = f"{root.rstrip('/')}/{fmt}/{folder}"
    return path if release is None else f"{path}/release={release}"


def newest_release_view(spark: SparkSession, root: str, folder: str, columns: Sequence[str], view: str) -> None:
    """Make ``view`` show the newest committed release of the table in ``folder``, now and after later releases.

    The view finds the release in the manifest each time it is read, so the manifest alone switches
    all views of a root.  A view that does so already isn't touched.
    """
    names = ", ".join(f"`{c.replace('`', '``')}`" for c in columns)
    query = (f"SELECT {names} FROM parquet.`{release_table_path(root, folder)}` WHERE release = "
             f"(SELECT max(release) FROM json.`{manifest_path(root)}` WHERE folder = '{folder}')")
    if spark.catalog.tableExists(view):
        known = spark.sql(f"DESCRIBE EXTENDED `{view}`").filter("col_name = 'View Text'").first()
        if known and known["data_type"] == query:
            return
    spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS {query}")
