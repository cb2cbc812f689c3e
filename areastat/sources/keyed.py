"""A current-values table kept in buckets, updated by key.

A row's bucket is a hash of its series_id, or what the caller gives instead.

Each update merges incoming rows into only the buckets their keys fall in,
with the latest-vintage rule, writes those buckets to a new folder and
returns the new bucket map (bucket -> folder); untouched buckets keep their
folders.  Callers record the map after the write (a commit or progress
record), so a stop before the record leaves the previous table intact, and
replaying an update gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators.vintages import merge_latest
from areastat.sources.sinks import write_table

BUCKETS = 32
KEY = ["series_id", "date"]
COLUMNS = ["series_id", "date", "value", "vintage_date", "fetched_at"]
BUCKET_LIST = "array<struct<bucket: int, path: string>>"


def bucket_of() -> Column:
    return F.pmod(F.xxhash64(F.col("series_id")), F.lit(BUCKETS)).cast("int")


def upsert(spark: SparkSession, root: str, current: dict[int, str], incoming: DataFrame,
           tag: str, bucket: Column | None = None) -> dict[int, str]:
    """Merge reduced ``incoming`` rows into the table ``current``; returns the new map.

    ``bucket`` is the bucket number of a row, made from its key and never null; a table
    keeps to one such rule.  By default it is one of ``BUCKETS`` numbers.  The incoming
    rows are used twice (to list the touched buckets and to merge), so they are
    persisted for the update (memory, spilling to disk) and released after it.
    """
    bucket = bucket_of() if bucket is None else bucket
    rows = incoming.select(*COLUMNS).persist()
    try:
        touched = [r["b"] for r in rows.select(bucket.alias("b")).distinct().collect()]
        if not touched:
            return dict(current)
        previous = [current[b] for b in touched if b in current]
        merged = (rows if not previous
                  else merge_latest(spark.read.parquet(*previous).select(*COLUMNS), rows))
        folder = f"{root}/versions/{tag}-{uuid.uuid4().hex[:8]}"
        # Rebalancing splits large buckets over several tasks and files.
        out = merged.withColumn("bucket", bucket).hint("rebalance", "bucket").sortWithinPartitions("bucket", *KEY)
        write_table(out, folder, partition_by=["bucket"])
    finally:
        rows.unpersist()
    updated = dict(current)
    updated.update({b: f"{folder}/bucket={b}" for b in touched})
    return updated


def read(spark: SparkSession, buckets: dict[int, str]) -> DataFrame | None:
    """The table of a bucket map, or None when it is empty."""
    if not buckets:
        return None
    return spark.read.parquet(*buckets.values()).select(*COLUMNS)


def as_list(buckets: dict[int, str]) -> list[tuple[int, str]]:
    return sorted(buckets.items())


def from_list(items) -> dict[int, str]:
    return {b["bucket"]: b["path"] for b in (items or [])}
