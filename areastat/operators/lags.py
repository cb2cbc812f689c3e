"""Lags and changes over calendar time.

``prior`` looks up the value exactly n steps earlier on an integer time axis
with a one-row range frame, so a missing year gives null instead of silently
reaching further back.  ``positional_lag`` is the row-counting lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from areastat.functions.values import relative_change


def prior(value: str | Column, by: Sequence[str], order: str | Column, n: int) -> Column:
    """The value whose ``order`` is exactly ``order - n`` within ``by``; null if absent.

    ``order`` must be an integer axis (a year, a day number, ...).  When the
    unit has several rows at that point (a district value repeated on its
    county rows) they carry the same value, and ``max`` returns it.
    """
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*by).orderBy(o).rangeBetween(-n, -n)
    return F.max(v).over(w)


def positional_lag(value: str, by: Sequence[str], order: str, n: int) -> Column:
    """The value n rows earlier in ``order`` within ``by``; null for the first n rows."""
    return F.lag(value, n).over(Window.partitionBy(*by).orderBy(order))


def change(value: str, by: Sequence[str], order: str, n: int) -> Column:
    """pct((x - p) / p) with p the value n calendar steps earlier."""
    return relative_change(F.col(value), prior(value, by, order, n))


def absolute_change(value: str, by: Sequence[str], order: str, n: int = 1) -> Column:
    """x - p rounded half-even to a whole number, as a long."""
    return F.rint(F.col(value) - prior(value, by, order, n)).cast("long")


def day_number(date_col: str | Column) -> Column:
    """Days since 1970-01-01, an integer axis for day-exact lags."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(c)


def month_day_axis(date_col: str | Column) -> Column:
    """year * 10000 + month * 100 + day: a range of 10000 * n is the same day n years earlier."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)
