"""Turning points of annual series: the years in which they shifted to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from areastat.plans.inputs import series_current
from areastat.sources.tables import Tables


def split_levels(values: DataFrame, shortest: int = 3) -> DataFrame:
    """The segments of every series in ``values`` (series_id, date, value) that describe it best by their means.

    The best cut has the least sum of squared deviations from the means plus 2 * variance *
    ln(n) for each segment.  Segments have ``shortest`` values at least, unless there is only one.  If
    cuts are equally good, fewer segments win, then the earlier break.  Null values are skipped.
    """
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        x = rows["value"].to_numpy(float)
        n, centred = len(x), x - x.mean()
        sums, squares = (np.concatenate([[0.0], np.cumsum(c)]) for c in (centred, centred ** 2))
        slack, price = 1e-9 * squares[-1], 2 * x.var() * np.log(n)

        def cost(begin: int, end: np.ndarray) -> np.ndarray:
            return squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)

        # rest[i]: least cost of the values from i on in so many segments; cuts[k][i]: where the first of them ends.
        rest = np.array([cost(i, np.array([n]))[0] if i == 0 or n - i >= shortest else np.inf for i in range(n)])
        cuts, best, chosen = [np.full(n, n)], rest[0] + price, 0
        for k in range(1, n // shortest):
            longer, ends = np.full(n, np.inf), np.full(n, n)
            for i in range(n - shortest * (k + 1) + 1):
                end = np.arange(i + shortest, n - shortest * k + 1)
                total = cost(i, end) + rest[end]
                first = np.flatnonzero(total <= total.min() + slack)[0]
                longer[i], ends[i] = total[first], end[first]
            rest = longer
            cuts.append(ends)
            if rest[0] + price * (k + 1) < best - slack:
                best, chosen = rest[0] + price * (k + 1), k
        bounds = [0]
        for k in range(chosen, -1, -1):
            bounds.append(int(cuts[k][bounds[-1]]))
        date = rows["date"].tolist()
        return pd.DataFrame([(rows["series_id"].iloc[0], s, date[a], date[b - 1], b - a, x[a:b].mean())
                             for s, (a, b) in enumerate(zip(bounds, bounds[1:]), 1)],
                            columns=["series_id", "segment", "first_date", "last_date", "periods", "mean_value"])

    # A series has one value a year, so a group is small.
    return values.filter("value is not null").select("series_id", "date", "value").groupBy("series_id").applyInPandas(
        split, "series_id string, segment int, first_date date, last_date date, periods int, mean_value double")


def series_break_points(spark: SparkSession, data_dir: str, measure: str = "UNEMP", shortest: int = 3) -> DataFrame:
    """Levels that each annual series of ``measure`` went through, to tell turning points from passing swings."""
    return split_levels(series_current(Tables(spark, data_dir), [measure], "A"), shortest)
