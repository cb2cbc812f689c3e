"""Next-year county unemployment rates.

An annual rate lags behind the turn of the economy: by the end of the year the
monthly rates already stand above or below the year's mean, and the next year
goes on from there.  The model carries that distance forward:

    rate[t+1] - rate[t] = b * (last quarter of t - rate[t])

One distributed aggregate fits ``b`` over all county-years.  The model is checked
on held-out years before it is used: each of the last years is forecast from a
fit on the years before it, and the model is kept only if its mean absolute
error beats the naive forecast, the last rate, there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import ratio
from areastat.operators.geography import county_dimension
from areastat.operators.lags import prior
from areastat.operators.reshape import strict_pivot
from areastat.plans.county import county_long
from areastat.plans.inputs import catalog_series, current_of
from areastat.session import shared_dir
from areastat.sources.tables import Tables

COUNTY = ["state", "district", "fips", "name"]


def monthly_rates_by_year(t: Tables) -> DataFrame:
    """Long rows of each area's mean monthly rate over the year and over its last quarter.

    A year without a rate in its last quarter is not over yet and has no row.
    """
    chosen = catalog_series(t, ["URATE"], "M").select("series_id", "geo_fips")
    months = current_of(t, selection=chosen, carry=("geo_fips",))
    quarter = F.avg(F.when(F.month("date") > 9, F.col("value")))
    yearly = (months.groupBy("series_id", "geo_fips", F.year("date").alias("year"))
              .agg(F.avg("value").alias("MONTHS"), quarter.alias("LAST_QUARTER"))
              .filter(F.col("LAST_QUARTER").isNotNull()))
    items = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in ("MONTHS", "LAST_QUARTER")])
    return yearly.select(F.col("geo_fips").alias("fips"), "year", F.col("series_id").alias("check"), F.inline(items))


def rate_history(t: Tables) -> DataFrame:
    """state, district, fips, name, year, rate, momentum, next_rate per county-year.

    The rate is unemployed over labour force; where an annual count is missing,
    the mean of the monthly rates stands in.
    """
    annual = county_long(t, ["UNEMP", "LABF"], first_year=None).select("fips", "year", "check", "item", "value")
    rows = annual.unionByName(monthly_rates_by_year(t)).join(county_dimension(t.county_codes, t.district_members), "fips")
    p = strict_pivot(rows, [*COUNTY, "year"], "item", "value", ["UNEMP", "LABF", "MONTHS", "LAST_QUARTER"],
                     check_col="check")
    p = p.withColumn("rate", F.coalesce(ratio("UNEMP", "LABF") * 100.0, "MONTHS"))
    return p.select(*COUNTY, "year", "rate", (F.col("LAST_QUARTER") - F.col("rate")).alias("momentum"),
                    prior("rate", ["fips"], "year", -1).alias("next_rate"))


def slopes(history: DataFrame, years: list[int]) -> dict[int, float]:
    """Least-squares ``b`` for the forecast of each year, fitted on what was known before it.

    Each county-year is repeated once per forecast it may teach, so all fits
    share one map-side combined aggregate.
    """
    x, y = F.col("momentum"), F.col("next_rate") - F.col("rate")
    target = F.explode(F.filter(F.array(*[F.lit(year) for year in years]), lambda target: F.col("year") < target - 1))
    sums = (history.filter(x.isNotNull() & y.isNotNull()).select("*", target.alias("target")).groupBy("target")
            .agg(F.try_divide(F.sum(x * y), F.sum(x * x)).alias("b")).collect())
    found = {r["target"]: r["b"] for r in sums}
    return {year: found.get(year) or 0.0 for year in years}


def predict(rows: DataFrame, slope: float) -> DataFrame:
    """Adds naive_rate (the last rate) and forecast_rate (never below 0; the last rate without momentum)."""
    model = F.col("rate") + F.lit(slope) * F.coalesce("momentum", F.lit(0.0))
    return rows.withColumns({"naive_rate": F.col("rate"), "forecast_rate": F.greatest(model, F.lit(0.0))})


def backtest(history: DataFrame, years: list[int], fitted: dict[int, float] | None = None) -> DataFrame:
    """year, model_mae, naive_mae, counties: each year forecast from the years before it."""
    fitted = fitted or slopes(history, years)
    known = history.filter(F.col("rate").isNotNull() & F.col("next_rate").isNotNull())
    scored = reduce(DataFrame.unionByName, [predict(known.filter(F.col("year") == year - 1), fitted[year]) for year in years])
    return (scored.groupBy((F.col("year") + 1).alias("year"))
            .agg(F.avg(F.abs(F.col("forecast_rate") - F.col("next_rate"))).alias("model_mae"),
                 F.avg(F.abs(F.col("naive_rate") - F.col("next_rate"))).alias("naive_mae"),
                 F.count(F.lit(1)).alias("counties")))


def saved_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate history computed once and checkpointed to the shared folder.

    The forecast reads the history in several steps (last year, fits, scoring);
    the checkpoint keeps the series store from being scanned again for each, and
    cuts the lineage so a lost executor recomputes from the saved history.
    """
    shared_dir(spark)
    return rate_history(Tables(spark, data_dir)).checkpoint()


def _last_year(history: DataFrame) -> int | None:
    return history.filter(F.col("rate").isNotNull()).agg(F.max("year")).first()[0]


def forecast_counties(history: DataFrame, holdout_years: int = 3) -> DataFrame:
    """The rate of every county in the year after the last one of the history.

    A county whose own history ends earlier gets its last known rate.
    """
    last = _last_year(history) or 0
    held_out = list(range(last - holdout_years + 1, last + 1))
    fitted = slopes(history, [*held_out, last + 1])
    scores = backtest(history, held_out, fitted).agg(F.sum("model_mae"), F.sum("naive_mae")).first()
    better = scores[0] is not None and scores[0] < scores[1]
    known = history.filter(F.col("rate").isNotNull())
    base = known.join(known.groupBy("fips").agg(F.max("year").alias("year")), ["fips", "year"])
    base = base.withColumn("momentum", F.when(F.col("year") == last, F.col("momentum")))
    method = F.when(F.lit(better) & F.col("momentum").isNotNull(), "model").otherwise("naive")
    return predict(base, fitted[last + 1] if better else 0.0).select(
        "state", "fips", "name", "district", F.col("year").alias("base_year"), F.lit(last + 1).alias("forecast_year"),
        F.col("rate").alias("last_rate"), "momentum", "forecast_rate", "naive_rate", method.alias("method"))


def unemployment_forecast(spark: SparkSession, data_dir: str, holdout_years: int = 3) -> DataFrame:
    """Next year's unemployment rate (percent) for every county with a rate history.

    The model is used only when it beat the naive forecast (the last rate) on
    the last ``holdout_years`` held-out years.  ``method`` says which was used.
    """
    return forecast_counties(saved_history(spark, data_dir), holdout_years)


def unemployment_forecast_backtest(spark: SparkSession, data_dir: str, holdout_years: int = 3) -> DataFrame:
    """Held-out accuracy of the model and of the naive forecast for the last years."""
    history = saved_history(spark, data_dir)
    last = _last_year(history) or 0
    return backtest(history, list(range(last - holdout_years + 1, last + 1)))
