"""Series whose next value is overdue, watched as saved responses arrive.

The stream logs when each period of a series was first saved: every
micro-batch appends one row for each (series_id, date) it holds.  The
checkpoint says which files were read.  Alerts are worked out from the log
when it is read, so a row that was saved in time but arrives late withdraws
its alert, and a micro-batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.sources.tables import Tables
from areastat.streaming.latest import observation_stream, state_folder, stream_source

WAITS = {"W": 14, "M": 62, "A": 730}  # longest wait for the next period in days, by frequency
LOG = "series_id string, date date, first_saved timestamp, last_saved timestamp"


def log_arrivals(rows: DataFrame, log: str, checkpoint: str) -> None:
    """Append the save times of every row available now to the table at ``log``."""
    def append(batch: DataFrame, _: int) -> None:
        (batch.groupBy("series_id", "date").agg(F.min("fetched_at").alias("first_saved"), F.max("fetched_at").alias("last_saved"))
         .write.mode("append").parquet(log))

    (rows.select("series_id", "date", "fetched_at").writeStream.foreachBatch(append)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def overdue(log: DataFrame, catalog: DataFrame, waits: Mapping[str, int] = WAITS) -> DataFrame:
    """Every period that was news and whose successor came too late or is still missing.

    A period is news if it is later than all that were saved before it.  Of
    several saved at the same moment only the latest is.
    """
    now = log.agg(F.max("last_saved")).first()[0]
    wait = F.coalesce(*[F.when(F.col("frequency") == f, F.make_dt_interval(F.lit(days))) for f, days in waits.items()])
    watched = catalog.groupBy("series_id").agg(F.min("frequency").alias("frequency")).select("series_id", wait.alias("wait"))
    arrivals = log.groupBy("series_id", "date").agg(F.min("first_saved").alias("last_news_at")).filter(
        F.col("last_news_at").isNotNull() & F.col("date").isNotNull())
    line = Window.partitionBy("series_id").orderBy("last_news_at")
    so_far = line.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    news = arrivals.withColumn("latest", F.max("date").over(so_far)).filter("date = latest")
    news = news.withColumn("resolved_at", F.lead("last_news_at").over(line)).join(watched, "series_id")
    return (news.withColumn("due_at", F.col("last_news_at") + F.col("wait"))
            .filter(F.coalesce("resolved_at", F.lit(now).cast("timestamp")) > F.col("due_at"))
            .select("series_id", F.col("date").alias("last_date"), "last_news_at", "due_at", "resolved_at"))


def stale_series_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Series that waited too long for their next period, from a stream over the saved rows.

    Log and checkpoint live in ``state_dir`` (by default a folder below the
    shared folder named for the input), so the next run reads new files only.
    """
    source = stream_source(data_dir)
    folder = state_dir or state_folder(spark, "stale_series_alerts", source)
    log_arrivals(observation_stream(spark, source), f"{folder}/arrivals", f"{folder}/checkpoint")
    return overdue(spark.read.schema(LOG).parquet(f"{folder}/arrivals"), Tables(spark, data_dir).series_catalog)
