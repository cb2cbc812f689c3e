"""Reducing saved series rows to one value per series and period.

The series store keeps every saved response: a (series_id, date) can have
several vintages, each vintage can be saved several times, and rows repeat.
The reductions here are plain hash aggregates: every field of the winning
row is taken with ``max_by``/``min_by`` over one ``decimal(38,0)`` key that
orders like (vintage day, save time).  All aggregation buffers are then
fixed-width, so Spark runs them as map-side combined hash aggregates (no
sort of the input); a series with a very large share of the rows is spread
over its many periods, and no period ever has to be held as a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.functions.values import parse_number

KEY = ("series_id", "date")

# The order key packs (vintage day, save time in microseconds) into one
# integer: (days + DAY_OFFSET) * SCALE + (micros + MICRO_OFFSET).  The
# offsets keep both parts positive for any date between the years 1000 and
# 3000, and SCALE leaves room for the whole micros part, so the key orders
# exactly like the pair.
DAY_OFFSET = 1_000_000
MICRO_OFFSET = 5 * 10 ** 16
SCALE = 10 ** 17
_DEC = "decimal(38,0)"


def vintage_order(vintage: str = "vintage_date", fetched: str = "fetched_at") -> Column:
    """A decimal key ordering rows by vintage day, then by save time (null first)."""
    days = F.unix_date(F.col(vintage)).cast(_DEC) + F.lit(DAY_OFFSET).cast(_DEC)
    micros = F.coalesce(F.unix_micros(F.col(fetched)), F.lit(-MICRO_OFFSET)).cast(_DEC)
    return days * F.lit(SCALE).cast(_DEC) + micros + F.lit(MICRO_OFFSET).cast(_DEC)


def _latest(order: Column, value: Column) -> list[Column]:
    return [F.max_by(value, order).alias("value"),
            F.max_by(F.col("vintage_date"), order).alias("vintage_date"),
            F.max_by(F.col("fetched_at"), order).alias("fetched_at")]


def current_values(observations: DataFrame, carry: tuple[str, ...] = (),
                   with_revisions: bool = False) -> DataFrame:
    """One row per (series_id, date): the row with the latest vintage_date,
    then the latest fetched_at.

    ``value`` is the trimmed text as a number ('.', empty, null and non-numbers
    give null).  ``carry`` names columns that are constant per series (such as
    catalog attributes joined in beforehand) to keep in the output.
    ``revisions`` is the number of distinct vintages minus one.
    Rows tied on vintage and save time are copies, so any of them may win.
    """
    aggs = _latest(vintage_order(), parse_number("value"))
    if with_revisions:
        aggs.append((F.count_distinct("vintage_date") - 1).cast("int").alias("revisions"))
    return observations.groupBy(*KEY, *carry).agg(*aggs)


def first_and_latest(observations: DataFrame) -> DataFrame:
    """First (earliest vintage, earliest save) and latest row of every series period."""
    v = parse_number("value")
    order = vintage_order()
    return (observations.groupBy(*KEY)
            .agg(F.min_by(v, order).alias("first_value"),
                 F.min_by(F.col("vintage_date"), order).alias("first_vintage_date"),
                 F.max_by(v, order).alias("latest_value"),
                 F.max_by(F.col("vintage_date"), order).alias("latest_vintage_date"),
                 F.max_by(F.col("fetched_at"), order).alias("latest_fetched_at")))


def values_as_of(observations: DataFrame, as_of: str) -> DataFrame:
    """Values as published on a given day: vintages after it are ignored.

    The vintage filter is pushed into the Parquet scan.
    """
    published = observations.filter(F.col("vintage_date") <= F.to_date(F.lit(as_of)))
    return current_values(published)


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert reduced rows into a reduced table: for each (series_id, date) the
    row with the later vintage_date, or equal vintage and later fetched_at, wins.

    Both inputs have columns series_id, date, value, vintage_date, fetched_at.
    The merge is idempotent, so replaying a batch leaves the table unchanged.
    """
    cols = ["series_id", "date", "value", "vintage_date", "fetched_at"]
    both = stored.select(*cols).unionByName(incoming.select(*cols))
    return both.groupBy(*KEY).agg(*_latest(vintage_order(), F.col("value")))


def annual_current(observations: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Current values of annual periods (dated 1 January) with an integer ``year``."""
    jan1 = observations.filter((F.month("date") == 1) & (F.dayofmonth("date") == 1))
    return current_values(jan1, carry).withColumn("year", F.year("date"))
