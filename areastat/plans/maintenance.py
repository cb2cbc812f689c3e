"""Keeping the current-values table up to date in restartable batches.

The table lives below a state folder, split into buckets by years and series
(:mod:`areastat.sources.keyed`).  New rows mostly concern recent years, so the
older part of the table stays as it is.  Each batch of newly saved rows is reduced
and merged with the latest-vintage rule into only the buckets its keys fall
in; then one progress record names the folder of every bucket and how many
rows of each save day have been merged.  A run merges every day that now has
another number of rows, so rows saved since, and rows that arrive late with
an old save time, are both picked up.  A stop at any point leaves the last
recorded version intact, and replaying a batch changes nothing because
the merge keeps the same winner.  Versions are read back from storage, so
the lineage never grows with the number of batches.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators.vintages import current_values
from areastat.session import shared_dir
from areastat.sources import keyed
from areastat.sources.sinks import read_records, write_table
from areastat.sources.tables import Tables

# One record per merged batch: the folder of every bucket of the table, the newest
# save time in it (microseconds since the epoch), and the rows merged of each save day.
# Days are counted from the cutoff; day 0 and earlier ones lie before it.
PROGRESS_SCHEMA = (f"batch int, buckets {keyed.BUCKET_LIST}, last_fetched_at long, "
                   "days array<struct<day: int, rows: long>>")
COLUMNS = ["series_id", "date", "value", "vintage_date", "fetched_at"]
EMPTY_TABLE = "series_id string, date date, value double, vintage_date date, fetched_at timestamp"

# Records of tables whose buckets don't depend on the year are in ``progress`` and aren't resumed.
PROGRESS = "progress-by-years"
YEARS = 4
SERIES_BUCKETS = 4

DAY_MICROS = 86_400_000_000


def bucket_of() -> Column:
    """Bucket of a row: its ``YEARS`` years and a hash of its series."""
    years = F.coalesce(F.floor(F.year("date") / YEARS), F.lit(0))
    return (years * SERIES_BUCKETS + F.pmod(F.xxhash64("series_id"), F.lit(SERIES_BUCKETS))).cast("int")


def _micros(ts: str) -> int:
    """Microseconds since the epoch of an ISO time; a time without offset is UTC."""
    dt = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def _instant(micros: int):
    """A timestamp literal from microseconds since the epoch (time-zone free)."""
    return F.timestamp_micros(F.lit(micros))


def _progress(spark: SparkSession, state_dir: str) -> list:
    records = read_records(spark, f"{state_dir}/{PROGRESS}", PROGRESS_SCHEMA)
    return records.orderBy("batch").collect() if records is not None else []


def _batches(days: list[int], batch_days: int) -> list[list[int]]:
    """Sorted days in batches: those up to the cutoff, then windows of ``batch_days``."""
    out: list[list[int]] = []
    for day in days:
        if out and (day <= 0 or 0 < out[-1][0] and day < out[-1][0] + batch_days):
            out[-1].append(day)
        else:
            out.append([day])
    return out


def merge_in_batches(spark: SparkSession, observations: DataFrame, state_dir: str,
                     cutoff: int, batch_days: int = 1096,
                     max_batches: int | None = None) -> DataFrame:
    """Build the table from rows saved up to ``cutoff`` (microseconds since the
    epoch), then merge later rows in ``batch_days`` windows of ``fetched_at``.
    ``max_batches`` stops early (as a stop would); calling again resumes."""
    obs = observations.select(*COLUMNS)
    saved_at = F.unix_micros("fetched_at")
    day = F.ceil((saved_at - cutoff) / DAY_MICROS).cast("int")
    # One number per calendar day; the scan reads only the save times.
    present = {r["day"]: r for r in obs.groupBy(day.alias("day")).agg(
        F.count("*").alias("rows"), F.max(saved_at).alias("newest")).collect()}
    done = _progress(spark, state_dir)
    merged = {d["day"]: d["rows"] for record in done for d in record["days"]}
    buckets = keyed.from_list(done[-1]["buckets"]) if done else {}
    newest = done[-1]["last_fetched_at"] if done else None
    batch = done[-1]["batch"] if done else -1
    waiting = sorted(d for d, r in present.items() if merged.get(d) != r["rows"])
    for days in _batches(waiting, batch_days)[:max_batches]:
        batch += 1
        # Bounds are constant timestamps, so the save-time range reaches the Parquet scan.
        incoming = obs.filter((F.col("fetched_at") > _instant(cutoff + (days[0] - 1) * DAY_MICROS))
                              & (F.col("fetched_at") <= _instant(cutoff + days[-1] * DAY_MICROS)))
        buckets = keyed.upsert(spark, state_dir, buckets, current_values(incoming), f"v{batch:06d}", bucket_of())
        newest = max([present[d]["newest"] for d in days] + ([newest] if newest is not None else []))
        record = (batch, keyed.as_list(buckets), newest, [(d, present[d]["rows"]) for d in days])
        write_table(spark.createDataFrame([record], PROGRESS_SCHEMA).coalesce(1),
                    f"{state_dir}/{PROGRESS}/b{batch:06d}-{uuid.uuid4().hex[:8]}", fmt="json")
    table = keyed.read(spark, buckets)
    if table is None:
        return spark.createDataFrame([], EMPTY_TABLE)
    return table


def merge_new_vintages(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01T00:00:00Z",
                       batch_days: int = 1096, state_dir: str | None = None) -> DataFrame:
    """Current values kept up to date by merging rows saved after ``cutoff`` in batches.

    The state folder defaults to one below the shared folder named for the
    input and cutoff, so rerunning the job resumes where the last run stopped.
    """
    key = hashlib.sha1(f"{data_dir}|{cutoff}|{batch_days}|{YEARS}|{SERIES_BUCKETS}".encode()).hexdigest()[:16]
    key = f"days-{key}"
    state_dir = state_dir or f"{shared_dir(spark)}/merge_new_vintages/{key}"
    obs = Tables(spark, data_dir).series_observations
    return merge_in_batches(spark, obs, state_dir, _micros(cutoff), batch_days)
