"""Unemployment rates without their seasonal pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.operators.reshape import sum_all
from areastat.plans.inputs import current_of
from areastat.sources.tables import Tables

HALF_YEAR = 6


def seasonally_adjust(monthly: DataFrame) -> DataFrame:
    """Adds trend, seasonal_factor and adjusted to monthly values (series_id, date, value).

    Classical multiplicative decomposition: the trend is a centred moving average
    over a year, and a month's factor is the mean ratio of value to trend in that
    month, scaled so that the twelve factors of a series have mean 1.  A series
    without a ratio in some month gets no factors.
    """
    months = Window.partitionBy("series_id").orderBy(F.year("date") * 12 + F.month("date"))
    around = months.rangeBetween(-HALF_YEAR, HALF_YEAR)
    ends = (F.sum("value").over(months.rangeBetween(-HALF_YEAR, -HALF_YEAR))
            + F.sum("value").over(months.rangeBetween(HALF_YEAR, HALF_YEAR)))
    between = F.sum("value").over(months.rangeBetween(1 - HALF_YEAR, HALF_YEAR - 1))
    trend = F.when(F.count("value").over(around) == 2 * HALF_YEAR + 1, (ends / 2 + between) / 12)

    def month_mean(month: int) -> Column:
        ratios = F.when(F.month("date") == month, F.try_divide("value", "trend"))
        return F.avg(ratios).over(Window.partitionBy("series_id"))

    raw = [f"_{month}" for month in range(1, 13)]
    factors = (monthly.withColumn("trend", trend)
               .withColumns({name: month_mean(month) for month, name in enumerate(raw, 1)}))
    factor = F.try_divide(F.get(F.array(*raw), F.month("date") - 1), sum_all(raw) / 12)
    return (factors.withColumn("seasonal_factor", factor).drop(*raw)
            .withColumn("adjusted", F.try_divide("value", "seasonal_factor")))


def seasonally_adjusted_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unemployment rates of all areas, with their trend and without their seasonal pattern."""
    t = Tables(spark, data_dir)
    chosen = (t.series_catalog.filter((F.col("measure") == "URATE") & (F.col("frequency") == "M")
                                      & (F.col("seasonal_adjustment") == "Not Seasonally Adjusted"))
              .select("series_id", "geo_fips"))
    monthly = current_of(t, selection=chosen, carry=("geo_fips",)).select("series_id", "geo_fips", "date", "value")
    return seasonally_adjust(monthly).select("series_id", "geo_fips", "date", "value", "trend",
                                             "seasonal_factor", "adjusted")
