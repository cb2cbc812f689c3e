"""Streaming upkeep of current values.

Saved responses arrive as files of series rows.  Each micro-batch is reduced
to the latest row of its (series_id, date) and merged into the sink, a table
updated by key with the same latest-row rule.  The stream keeps no state of
its own, so the checkpoint holds only which files were read, and late rows
are never dropped.  Files must arrive under new names: a file rewritten under
its old name isn't read again.

The table is split into hash buckets of series_id, and only the buckets a
batch touches are rewritten; a commit record then names the folder of every
bucket.  A micro-batch replayed after a stop merges into the last committed
version again and gives the same table, so restarts never lose or double a
row.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators.vintages import current_values
from areastat.session import shared_dir, table_path
from areastat.sources import keyed
from areastat.sources.sinks import read_records, write_table
from areastat.sources.tables import SCHEMAS

KEY = ["series_id", "date"]
COLUMNS = ["series_id", "date", "value", "vintage_date", "fetched_at"]


def stream_source(data_dir: str) -> str:
    """Path pattern of the saved series rows: the stored file, or a folder of
    arriving files named ``series_observations*.parquet``."""
    return table_path(data_dir, "series_observations*")


def observation_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Series rows of the files matching ``path`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["series_observations"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


COMMIT_SCHEMA = f"batch_id long, buckets {keyed.BUCKET_LIST}"


def committed_buckets(spark: SparkSession, sink: str) -> dict[int, str]:
    """Bucket -> folder of the newest committed version of the sink table."""
    commits = read_records(spark, f"{sink}/commits", COMMIT_SCHEMA)
    row = commits and commits.orderBy(F.col("batch_id").desc()).select("buckets").first()
    return keyed.from_list(row["buckets"]) if row else {}


def upsert_batch(spark: SparkSession, sink: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of changed keys into the touched buckets of the sink table."""
    current = committed_buckets(spark, sink)
    updated = keyed.upsert(spark, sink, current, batch, f"v{batch_id:09d}")
    if updated == current:
        return
    commit = spark.createDataFrame([(batch_id, keyed.as_list(updated))], COMMIT_SCHEMA)
    write_table(commit.coalesce(1), f"{sink}/commits/b{batch_id:09d}-{uuid.uuid4().hex[:8]}", fmt="json")


def run_to_sink(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Merge every row available now into the sink by key."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, sink, current_values(batch), batch_id)

    query = (rows.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """The sink table: one row per (series_id, date) with its latest row."""
    table = keyed.read(spark, committed_buckets(spark, sink))
    if table is None:
        return spark.createDataFrame([], SCHEMAS["series_observations"]).select(
            *KEY, F.lit(None).cast("double").alias("value"), "vintage_date", "fetched_at")
    return table


# Version of the checkpoint and sink layout; part of the default state folder
# name, so a changed layout starts a new folder instead of resuming an old one.
SINK_LAYOUT = "keyed-buckets-v2"


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable state folder of a stream over ``source`` below the shared folder."""
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}/{SINK_LAYOUT}-{key}"


def stream_latest_values(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Latest value per series period, kept by a stream over the saved rows.

    The checkpoint and sink live in ``state_dir`` (by default a folder below
    the shared folder named for the input), so running the job again resumes
    from the checkpoint and only processes files that arrived since.
    """
    source = stream_source(data_dir)
    folder = state_dir or state_folder(spark, "stream_latest_values", source)
    run_to_sink(observation_stream(spark, source), f"{folder}/sink", f"{folder}/checkpoint")
    return read_latest(spark, f"{folder}/sink").select(*COLUMNS)
