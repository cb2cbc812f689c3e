"""Benchmark decontamination with a prefix-filtered set join.

Every run of ``WINDOW`` words of a benchmark item is a window; an item of
fewer words, but not none, is one window.  A document that contains a window
must contain each of its shingles, so one is enough to find it: the one that
is rarest over all documents.  Documents send only places where such a
shingle may stand, with the words around it.  The join on the shingle, the
room that the window needs before and behind it, and a comparison word by
word decide.

Words are runs of letters, digits and characters outside ASCII in lower case.
Null texts have no words, hits or items.  Every row is judged by its own text,
also where ids are null or repeated; an item that is listed twice counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import bucket_counts, map_texts, numbered, saved
from areastat.llm.words import Words
from areastat.session import table_path

WINDOW = 10
SHINGLE = 3
BUCKETS = 1 << 14      # of shingle counts
SIEVE_BITS = 20        # of the bitmap of wanted shingles: 128 KB whatever the benchmark's size


def _buckets(texts: Sequence[str | None]) -> np.ndarray:
    return (Words(texts).shingles(SHINGLE)[1] >> np.uint64(50)).astype(np.int64)


def item_windows(items: DataFrame, counts: np.ndarray, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Windows of the items: the words, and the rarest shingle with its place.

    ``counts`` says how often each shingle bucket occurs in the documents.  A window
    shorter than a shingle is its own.
    """
    kind = "array<struct<words string, size int, width int, shingle long, at int>>"

    def windows(texts):
        w, out = Words(texts), []
        for low, high in zip(w.bounds, w.bounds[1:]):
            own, size = [], int(min(WINDOW, high - low))
            width = min(SHINGLE, size)
            if size:
                hashes = w.hashes[low:high]
                shingles = single(hashes, width)
                rare = counts[(shingles >> np.uint64(50)).astype(np.int64)]
                for k in range(high - low - size + 1):
                    at = int(rare[k:k + size - width + 1].argmin())
                    own.append({"words": w.text(low + k, low + k + size), "size": size, "width": width,
                                "shingle": int(shingles[k + at].astype(np.int64)), "at": at})
            out.append(own)
        return {"windows": pa.array(out, pa.list_(pa.struct(
            [("words", pa.string()), ("size", pa.int32()), ("width", pa.int32()), ("shingle", pa.int64()),
             ("at", pa.int32())])))}

    return map_texts(items, windows, f"windows {kind}", text, [item_id]).select(
        F.col(item_id).alias("item_id"), F.inline("windows")).distinct()


def single(hashes: np.ndarray, width: int) -> np.ndarray:
    """Shingle hashes of the words of one text, as ``Words.shingles`` has them."""
    w = Words([])
    w.doc = np.zeros(len(hashes), np.int64)
    return w.shingles(width, hashes)[1]


def find_places(docs: DataFrame, sieve: np.ndarray, widths: Sequence[int], text: str = "text") -> DataFrame:
    """``row``, ``n_words`` and the places of wanted shingles for every document.

    A place has the shingle, its first word's number, the words around it that a
    window may need, and how many of them stand before it.
    """
    reach = WINDOW - 1
    place = pa.struct([("shingle", pa.int64()), ("start", pa.int64()), ("around", pa.string()), ("before", pa.int32())])

    def places(texts):
        w, wanted = Words(texts), np.unpackbits(sieve)
        hashes, out = w.hashes, [[] for _ in texts]
        for width in widths:
            first, shingles = w.shingles(width, hashes)
            found = np.flatnonzero(wanted[(shingles & np.uint64((1 << SIEVE_BITS) - 1)).astype(np.int64)])
            for i, h in zip(first[found].tolist(), shingles[found].astype(np.int64).tolist()):
                d = w.doc[i]
                low, high = max(w.bounds[d], i - reach), min(w.bounds[d + 1], i + width + reach)
                out[d].append({"shingle": h, "start": i - w.bounds[d], "around": w.text(low, high), "before": i - low})
        return {"n_words": np.diff(w.bounds), "places": pa.array(out, pa.list_(place))}

    return map_texts(docs, places, "n_words long, places array<struct<shingle long, start long, around string, "
                                   "before int>>", text)


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside a window's occurrence) and ``items`` for every row."""
    windows = saved(item_windows(items, bucket_counts(docs, _buckets, BUCKETS, text)), "windows")
    widths = [r[0] for r in windows.select("width").distinct().collect()]
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    bits = windows.select(F.col("shingle").bitwiseAND((1 << SIEVE_BITS) - 1).alias("bit")).distinct().toPandas()
    sieve[bits["bit"].to_numpy(np.int64)] = True
    found = saved(find_places(docs.select(F.col(doc_id).alias("doc_id"), text), np.packbits(sieve), widths, text)
                  .withColumn("row", F.monotonically_increasing_id()), "places")
    hits = (found.select("row", F.inline("places")).join(windows, "shingle")
            .filter("before >= at")
            .filter("array_join(slice(split(around, ' '), before - at + 1, size), ' ') = words")
            .groupBy("row").agg(F.array_sort(F.collect_set(F.struct(
                (F.col("start") - F.col("at")).alias("low"), (F.col("start") - F.col("at") + F.col("size")).alias("high"))))
                .alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    covered = F.expr("aggregate(spans, struct(0L as n, 0L as high), (a, s) -> struct("
                     "a.n + greatest(0L, s.high - greatest(a.high, s.low)) as n, greatest(a.high, s.high) as high), a -> a.n)")
    return (found.select("row", "doc_id", "n_words").join(hits.select("row", covered.alias("n_hit"), "items"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    docs, items = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without a benchmark passage, with their columns as they were.

    The numbers of the documents to drop are saved first.  Spark then knows their size and,
    while they are few, sends them to the texts instead of shuffling the texts.
    """
    rows, row = numbered(docs, "numbered")
    found = contamination(rows, spark.read.parquet(table_path(data_dir, "benchmark")), row)
    hit = saved(found.filter("n_hit > 0").select(F.col("doc_id").alias(row)), "hit")
    return rows.join(hit, row, "left_anti").select(
        *(F.col(f"`{c}`") for c in docs.columns))
