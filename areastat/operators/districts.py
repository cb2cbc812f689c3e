"""District aggregates that keep every county row.

A district value is computed over the county rows of one district and year
and repeated on each of them.  Sums and means follow the rule that one
missing member value makes the district value missing: a county with a row
but a null value nulls the district, a county without a row is simply left
out.  Counties without a district get null district values.

All windows partition by (state, district, ...), so a panel that is
hash-partitioned by (state, district) once (``by_district``) needs no
further shuffle for the county lags, the district-year aggregates and the
district lags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions.values import rate_percent, relative_change, round_half_even
from areastat.operators.lags import prior

DISTRICT = ("state", "district")


def by_district(panel: DataFrame) -> DataFrame:
    """Co-locate each district's rows so every later window runs without a shuffle."""
    return panel.repartition(*DISTRICT)


def _year_window(year: str = "year"):
    return Window.partitionBy(*DISTRICT, year)


def _terms(value: str | Column, present: str | Column | None) -> tuple[Column, Column]:
    """(value on counted rows, 1 on counted rows) for the rows a district value covers."""
    v = F.col(value) if isinstance(value, str) else value
    if present is None:
        return v, F.lit(1)
    p = F.col(present) if isinstance(present, str) else present
    return F.when(p, v), F.when(p, F.lit(1))


def _complete(value: str | Column, present: str | Column | None, year: str) -> Column:
    v, one = _terms(value, present)
    w = _year_window(year)
    n_rows = F.count(one).over(w)
    return F.col("district").isNotNull() & (n_rows > 0) & (F.count(v).over(w) == n_rows)


def district_sum(value: str | Column, present: str | Column | None = None,
                 year: str = "year") -> Column:
    """Sum over the district's county rows of the year; null if any term is null.

    ``present`` marks the rows the sum covers (the counties that have a row
    of the measure that year); by default every row of the panel.
    """
    v, _ = _terms(value, present)
    return F.when(_complete(value, present, year), F.sum(v).over(_year_window(year)))


def district_mean(value: str | Column, present: str | Column | None = None,
                  year: str = "year", digits: int = 0) -> Column:
    """Unweighted mean over the district's county rows, rounded half-even.

    For median incomes this is a mean of medians, not a district median.
    """
    v, _ = _terms(value, present)
    return F.when(_complete(value, present, year),
                  round_half_even(F.avg(v).over(_year_window(year)), digits))


def district_rate(numerator: str, denominator: str, present: str | Column | None = None,
                  year: str = "year") -> Column:
    """pct(sum numerator / sum denominator): a ratio of sums, never a mean of rates."""
    return rate_percent(district_sum(numerator, present, year),
                        district_sum(denominator, present, year))


def district_count(year: str = "year") -> Column:
    return F.count(F.lit(1)).over(_year_window(year))


def county_change(value: str, n: int, year: str = "year") -> Column:
    """Change of a county value over n calendar years (unit: the county)."""
    return relative_change(F.col(value), county_prior(value, n, year))


def county_prior(value: str, n: int, year: str = "year") -> Column:
    # A county lies in one district, so (state, district, fips) is the county
    # and stays inside the (state, district) partitioning.
    return prior(value, [*DISTRICT, "fips"], year, n)


def district_change(value: str, n: int, year: str = "year") -> Column:
    """Change of a district value over n calendar years.

    The range frame looks at the district-year n years earlier, whatever the
    row order, so county rows never leak into each other.
    """
    p = prior(value, DISTRICT, year, n)
    return F.when(F.col("district").isNotNull(), relative_change(F.col(value), p))


def district_prior(value: str, n: int, year: str = "year") -> Column:
    return F.when(F.col("district").isNotNull(), prior(value, DISTRICT, year, n))
