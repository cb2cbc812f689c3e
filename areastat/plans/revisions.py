"""How far first releases are revised on average, with the range that chance alone would give."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators.vintages import first_and_latest
from areastat.plans.inputs import OBS_COLUMNS, catalog_series
from areastat.sources.tables import Tables

DRAWS = 4000  # resampled means for each range
FEWEST = 30   # revisions that a range needs
STEPS = 20    # bins for each factor of e
EXACT = "decimal(38,18)"


def mean_ranges(revisions: DataFrame, keys: list[str], draws: int = DRAWS) -> DataFrame:
    """Number, mean and the 95 % range of the bootstrapped mean of ``revision`` for each group of ``keys``.

    Revisions are first counted in bins of similar size, 5 % wide, with their
    sum and spread.  A resample then draws how often each bin occurs, so it
    costs the same for a thousand revisions and a billion, and no task holds
    more than the bins of one group.  Sums are decimal and the seed is fixed:
    the order of the rows doesn't matter.
    """
    x, rest = F.col("revision"), F.col("rest")
    size = F.when(F.abs(x) >= 1e-6, F.floor(F.log(F.abs(x)) * STEPS).cast("int"))  # null around 0
    sign = F.when(size.isNotNull(), F.signum(x).cast("int"))
    edge = F.coalesce(sign * F.exp(size / STEPS), F.lit(0.0))
    sums = {"total": x, "rest": rest, "squares": rest * rest}
    bins = revisions.select(*keys, "revision", sign.alias("sign"), size.alias("size"), (x - edge).alias("rest")).groupBy(
        *keys, "sign", "size").agg(F.count("*").alias("n"), *[F.sum(c.try_cast(EXACT)).cast("double").alias(k) for k, c in sums.items()])
    fewest = FEWEST

    def resample(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["sign", "size"])
        n, total, rest, squares = (group[c].to_numpy(float) for c in ("n", "total", "rest", "squares"))
        count = int(n.sum())
        low = high = None
        if count >= fewest:
            random = np.random.default_rng(0)
            drawn = random.multinomial(count, n / count, draws)
            spread = np.maximum(squares / n - (rest / n) ** 2, 0)
            sums = drawn @ (total / n) + np.sqrt(drawn @ spread) * random.standard_normal(draws)
            low, high = np.percentile(sums / count, [2.5, 97.5])
        return group[keys].head(1).assign(revisions=count, mean_revision=total.sum() / count, low=low, high=high)

    schema = revisions.select(*keys).schema
    for name, kind in {"revisions": "long", "mean_revision": "double", "low": "double", "high": "double"}.items():
        schema = schema.add(name, kind)
    return bins.groupBy(*keys).applyInPandas(resample, schema)


def revision_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revision of each measure in percent of the first release, to tell a lasting bias from chance.

    Periods released once, without a number or first released as 0 have no revision.
    """
    t = Tables(spark, data_dir)
    periods = first_and_latest(t.series_observations.select(*OBS_COLUMNS)).filter(
        "first_vintage_date <> latest_vintage_date and first_value <> 0 and latest_value is not null")
    revision = 100 * (F.col("latest_value") - F.col("first_value")) / F.abs("first_value")
    known = catalog_series(t, None, None).select("series_id", "measure", "frequency").distinct()
    return mean_ranges(periods.select("series_id", revision.alias("revision")).join(known, "series_id")
                       .select("measure", "frequency", "revision"), ["measure", "frequency"])
