"""Figures that are published only as totals: withheld employment cells and monthly GDP.

Both are small problems that don't touch each other: a state's cells of one year, and one
county's months.  Spark brings together what each needs, and numpy solves it in the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import is_county_code, is_state_code
from areastat.operators.geography import counties
from areastat.plans.inputs import employment_rows, regional_gdp, series_current
from areastat.session import new_run_folder
from areastat.sources.sinks import write_table
from areastat.sources.tables import Tables

ROUNDS = 20
SECTOR = "^(?!10$)[0-9]{2}(-[0-9]{2})?$"
HIDDEN = 20  # one known cell in so many is hidden to measure the error


def private_cells(t: Tables) -> DataFrame:
    """area_fips, state (its two digits), industry_code, year and value (null if withheld) of private employment.

    Counties and states, all industries together and by sector; copies count once.
    """
    e = employment_rows(t, 5, None).filter(
        (is_county_code("area_fips") | is_state_code("area_fips"))
        & ((F.col("industry_code") == "10") | F.col("industry_code").rlike(SECTOR)))
    known = F.when(F.coalesce(F.trim("disclosure_code"), F.lit("")) != "N", F.col("annual_avg_emplvl"))
    return (e.groupBy("area_fips", "industry_code", "year").agg(F.max(known).alias("value"))
            .withColumn("state", F.substring("area_fips", 1, 2)))


def fill_withheld(cells: DataFrame) -> DataFrame:
    """``estimate`` of every sector cell of a county whose value is null, by iterative proportional fitting.

    A county's total less its known sectors is what its withheld ones share, and so is a state's
    sector less the known counties.  The cells start alike and are scaled to both in turn.  A
    remainder that is negative or lacks its total isn't used; with neither of the two there is no estimate.
    """
    of_county = is_county_code("area_fips")
    sector = F.col("industry_code") != "10"

    def remainder(total: Column) -> Column:
        left = F.max(F.when(total, F.col("value"))) - F.coalesce(F.sum(F.when(of_county & sector, F.col("value"))), F.lit(0))
        return F.when(left >= 0, left).cast("double")

    by_county = cells.filter(of_county).groupBy("area_fips", "year").agg(remainder(~sector).alias("county_left"))
    by_sector = cells.filter(sector).groupBy("state", "industry_code", "year").agg(remainder(~of_county).alias("sector_left"))
    unknown = (cells.filter(of_county & sector & F.col("value").isNull()).drop("value")
               .join(by_county, ["area_fips", "year"]).join(by_sector, ["state", "industry_code", "year"]))
    rounds = ROUNDS

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.ones(len(rows))
        sides = []
        for key, left in (("industry_code", "sector_left"), ("area_fips", "county_left")):
            group = np.unique(rows[key], return_inverse=True)[1]
            target = np.full(group.max() + 1, np.nan)
            target[group] = rows[left]
            sides.append((group, target))
        for _ in range(rounds):
            for group, target in sides:
                total = np.bincount(group, x)
                usable = ~np.isnan(target) & (total > 0)
                x = x * np.where(usable, target / np.where(usable, total, 1), 1)[group]
        x[rows["sector_left"].isna() & rows["county_left"].isna()] = np.nan
        return rows[["area_fips", "industry_code", "year"]].assign(estimate=x)

    # One state and year at a time: a few thousand cells at most.
    out = unknown.groupBy("state", "year").applyInPandas(fit, "area_fips string, industry_code string, year int, estimate double")
    return out.withColumn("estimate", F.nanvl("estimate", F.lit(None).cast("double")))


def estimate_errors(cells: DataFrame) -> DataFrame:
    """How far estimates are off, by year: known cells are hidden, estimated and compared.

    ``relative_error`` is the sum of all absolute errors over the sum of the hidden values.
    """
    chosen = F.pmod(F.xxhash64("area_fips", "industry_code", "year"), F.lit(HIDDEN)) == 0
    hide = is_county_code("area_fips") & (F.col("industry_code") != "10") & chosen & F.col("value").isNotNull()
    hidden = cells.filter(hide).select("area_fips", "industry_code", "year", "value")
    estimates = fill_withheld(cells.withColumn("value", F.when(~hide, F.col("value"))))
    off = F.sum(F.abs(F.col("estimate") - F.col("value")))
    return (hidden.join(estimates.filter("estimate is not null"), ["area_fips", "industry_code", "year"])
            .groupBy("year").agg(F.count("*").alias("cells"), (off / F.count("*")).alias("mean_error"),
                                 F.try_divide(off, F.sum("value")).alias("relative_error")))


def suppressed_employment_estimates(spark: SparkSession, data_dir: str, errors: str | None = None) -> DataFrame:
    """Private employment that is withheld for a county and sector, estimated from the published totals.

    Writes what such estimates are worth, ``estimate_errors``, to the new folder ``errors``.
    """
    cells = private_cells(Tables(spark, data_dir))
    write_table(estimate_errors(cells), errors or new_run_folder(spark, "employment_estimate_errors"))
    return fill_withheld(cells)


def monthly_county_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual GDP of every county spread over the months along its employment.

    Of all monthly values that add up to the published years, those are taken whose ratio to employment
    changes least from month to month.  A month without positive employment takes
    the mean of the year's others.  Years without GDP or employment separate the runs that are solved together.
    """
    t = Tables(spark, data_dir)
    known = counties(t.county_codes).select("fips")
    gdp = regional_gdp(t).groupBy(F.col("geo_fips").alias("fips"), "year").agg(F.max("value").alias("annual")).filter("annual is not null")
    months = (series_current(t, ["EMPL"], "M").filter("value > 0")
              .groupBy(F.col("geo_fips").alias("fips"), F.year("date").alias("year"))
              .agg(*[F.max(F.when(F.month("date") == m, F.col("value"))).alias(f"m{m}") for m in range(1, 13)]))
    years = gdp.join(known, "fips").join(months, ["fips", "year"])
    columns = [f"m{m}" for m in range(1, 13)]

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        employed = rows[columns].to_numpy(float)
        employed = np.where(np.isnan(employed), np.nanmean(employed, axis=1)[:, None], employed)
        annual, year = rows["annual"].to_numpy(), rows["year"].to_numpy()
        out = np.empty(employed.shape)
        for run in np.split(np.arange(len(year)), np.flatnonzero(np.diff(year) != 1) + 1):
            # Least squared steps of the ratios under one sum for each year: a linear system with a multiplier a year.
            n, size = len(run) * 12, len(run) * 13
            weights = employed[run].ravel()
            scale, level = weights.mean(), max(np.abs(annual[run]).max(), 1.0)
            step = np.diff(np.eye(n), axis=0)
            sums = np.kron(np.eye(len(run)), np.ones(12)) * weights / scale
            system = np.zeros((size, size))
            system[:n, :n], system[n:, :n], system[:n, n:] = step.T @ step, sums, sums.T
            ratio = np.linalg.solve(system, np.concatenate([np.zeros(n), annual[run] / level]))[:n]
            months = (ratio * weights / scale * level).reshape(-1, 12)
            # Rounding in the solution must not show in the years' sums.
            out[run] = months + ((annual[run] - months.sum(axis=1)) / 12)[:, None]
        return pd.DataFrame({"fips": rows["fips"].repeat(12).to_numpy(), "year": year.repeat(12), "month": np.tile(np.arange(1, 13), len(year)),
                             "employed": employed.ravel(), "gdp": out.ravel()})

    return years.groupBy("fips").applyInPandas(spread, "fips string, year int, month int, employed double, gdp double").select(
        "fips", F.make_date("year", "month", F.lit(1)).alias("date"), "employed", "gdp")
