"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs, one of the target
texts and one of the whole corpus, give each text a weight: the log ratio of
its probability under the two.  Adding Gumbel noise to the weights and taking
the largest draws a sample without replacement in proportion to them.

The weight is that of a text of ``LENGTH`` n-grams, so long texts have no
advantage.  Null texts and texts without words have no weight and are never
drawn.  The noise depends on the key and the seed alone, so runs repeat.
Repeated rows share their noise; if the last places fall among them, only as
many of them are drawn as there are places.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import bucket_counts, labelled_texts, map_texts, numbered
from areastat.llm.words import Words, slices
from areastat.session import table_path

BUCKETS = 1 << 14
LENGTH = 200.0
TARGET_ROWS = 5000
SHARE = 0.75


def ngrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and every pair of neighbouring words."""
    w = Words(texts)
    hashes = w.hashes
    first, pairs = w.shingles(2, hashes)
    return (np.concatenate([hashes, pairs]) >> np.uint64(50)).astype(np.int64), np.concatenate([w.doc, w.doc[first]])


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target to raw probability by bucket, smoothed by one occurrence each."""
    p, q = target + 1.0, raw + 1.0
    return np.log(p / p.sum()) - np.log(q / q.sum())


def fit(rows: DataFrame, target: Sequence[str | None], text: str = "text") -> np.ndarray:
    """Log ratios from the target texts and the n-gram counts of all ``rows``."""
    wanted = np.zeros(BUCKETS, np.int64)
    for low, high in slices(target):
        wanted += np.bincount(ngrams(target[low:high])[0], minlength=BUCKETS)
    return log_ratio(wanted, bucket_counts(rows, lambda texts: ngrams(texts)[0], BUCKETS, text))


def weigh(df: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` with ``log_weight``, null for texts without words."""
    def weights(texts):
        bucket, doc = ngrams(texts)
        n = np.bincount(doc, minlength=len(texts))
        total = np.bincount(doc, ratios[bucket], minlength=len(texts))
        return {"log_weight": [LENGTH * t / k if k else None for t, k in zip(total, n)]}
    return map_texts(df, weights, "log_weight double", text)


def kth_largest(df: DataFrame, column: str, k: int, few: int = 10000) -> float | None:
    """The ``k``-th largest value of a column, null if it has fewer; exact.

    Histograms narrow the range until it holds ``few`` rows, which are read.
    """
    values = df.filter(F.col(column).isNotNull()).select(F.col(column).alias("v"))
    low, high, total = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not 0 < k <= total:
        return None
    while total > few and low < high:
        width = (high - low) / 1000
        if low + width == low:
            break
        place = F.least(F.floor((F.col("v") - low) / width), F.lit(999))
        bins = sorted(values.groupBy(place.alias("place")).agg(F.count("v"), F.min("v"), F.max("v")).collect(),
                      reverse=True)
        for _, n, least, most in bins:
            if k <= n:
                low, high, total = least, most, n
                break
            k -= n
        values = values.filter(F.col("v").between(low, high))
    top = values.groupBy("v").count().orderBy(F.desc("v")).limit(few + 1).collect()
    for v, n in top:
        k -= n
        if k <= 0:
            return v
    return None


def draw(weighted: DataFrame, k: int, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """``weighted`` with ``selected``, true for the ``k`` rows of the largest weight plus Gumbel noise."""
    unit = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy, row = numbered(weighted.withColumn("__noisy", F.col("log_weight") - F.log(-F.log(unit))), "weights")
    value, place = F.col("__noisy"), -F.col(row)
    least = kth_largest(noisy, "__noisy", k)
    if least is None:  # there are no more weights than places
        chosen = value.isNotNull() & F.lit(k > 0)
    else:
        room = k - noisy.filter(value > least).count()
        last = kth_largest(noisy.filter(value == least).select(place.alias("place")), "place", room)
        chosen = F.coalesce((value > least) | (value == least) & (place >= last), F.lit(False))
    return noisy.withColumn("selected", chosen).drop("__noisy", row)


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document against texts labelled as good, and whether the sample holds it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    good = labelled_texts(docs, labels.filter("quality = 1"), "quality", TARGET_ROWS)
    weighted = weigh(docs, fit(docs, good["text"].tolist())).select("doc_id", "log_weight")
    return draw(weighted, int(SHARE * docs.count()))
