"""Reshaping: strict long-to-wide pivots, calendar resampling and appends."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.functions.values import exact_mean


def strict_pivot(long: DataFrame, keys: Sequence[str], name_col: str, value_col: str,
                 names: Iterable[str], check_col: str | None = None,
                 aliases: dict[str, str] | None = None,
                 extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Long to wide with one column per listed name; absent cells are null.

    Written as conditional aggregation in one hash aggregate, so Spark
    combines rows map-side.  A cell fed by two different rows is an error,
    not a silent choice: ``check_col`` (default the value column) must be
    the same on every row of a cell; rows whose check value is null are not
    checked.  ``extra_aggs`` adds named aggregates to the same aggregate.
    """
    check = check_col or value_col
    aliases = aliases or {}
    aggs = []
    for name in names:
        hit = F.col(name_col) == F.lit(name)
        # The check value is compared through its 64-bit hash, which keeps the
        # aggregation buffers fixed-width (a hash aggregate, no sort).
        h = F.when(hit & F.col(check).isNotNull(), F.xxhash64(F.col(check)))
        c_min, c_max = F.min(h), F.max(h)
        clash = c_min != c_max
        msg = F.concat(F.lit(f"two different rows for {name} in one cell"))
        agg = F.when(clash, F.raise_error(msg)).otherwise(F.max(F.when(hit, F.col(value_col))))
        aggs.append(agg.alias(aliases.get(name, name)))
    aggs += [a.alias(n) for n, a in (extra_aggs or {}).items()]
    return long.groupBy(*keys).agg(*aggs)


def sum_all(columns: Sequence[str | Column]) -> Column:
    """Row total of several columns; any null term gives null."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return reduce(lambda a, b: a + b, cols)


def resample_annual(current: DataFrame, min_observations: int = 12,
                    by: Sequence[str] = ("series_id",)) -> DataFrame:
    """Average sub-annual current values into calendar years.

    ``observations`` counts months with a non-null value; the mean is null
    when fewer than ``min_observations`` months have one.
    """
    month = F.when(F.col("value").isNotNull(), F.trunc("date", "month"))
    return (current.groupBy(*by, F.year("date").alias("year"))
            .agg(F.count_distinct(month).cast("int").alias("observations"),
                 exact_mean("value").alias("_mean"))
            .select(*by, F.make_date("year", F.lit(1), F.lit(1)).alias("date"),
                    F.when(F.col("observations") >= min_observations, F.col("_mean"))
                    .alias("annual_mean"),
                    "observations"))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_tagged(frames: dict[str, DataFrame], tag: str = "tag") -> DataFrame:
    """Append tables and record each one's label in a text column."""
    return union_by_name([df.withColumn(tag, F.lit(label)) for label, df in frames.items()])
