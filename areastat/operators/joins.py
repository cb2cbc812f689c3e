"""Joins where null keys match null keys, as panel assembly needs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` where a null key part equals a null key part.

    Key columns come from whichever side has the row; the other columns of
    both sides follow.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    joined = l.join(r, cond, "full")
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    rest = ([F.col(f"_l.{c}") for c in left.columns if c not in keys]
            + [F.col(f"_r.{c}") for c in right.columns if c not in keys])
    return joined.select(*key_cols, *rest)


def self_join_all_columns(df: DataFrame) -> DataFrame:
    """The result of joining a table to itself on every column, null equal to null.

    A distinct row that occurs k times occurs k * k times in the result.
    Instead of matching k rows against k rows in one task, each distinct row
    is counted with a map-side combined aggregate and then replicated in two
    steps of k.  The k copies of the first step are spread over the cluster
    before the second step, so a heavily repeated row never makes one task
    emit all k * k rows.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    once = counted.select(*cols, "_k", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i"))
    spread = once.repartition(*cols, "_i")
    twice = spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_j"))
    return twice.select(*cols)
