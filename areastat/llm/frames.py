"""Helpers shared by the text operators: Arrow batches, samples, groups and components."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

import areastat
from areastat.llm.words import SLICE
from areastat.session import shared_dir


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, so that their Python workers can import it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    top = os.path.dirname(areastat.__file__)
    target = os.path.join(tempfile.mkdtemp(prefix="areastat-"), "areastat_workers.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, names in os.walk(top):
            for n in names:
                if n.endswith(".py"):
                    path = os.path.join(folder, n)
                    z.write(path, os.path.relpath(path, os.path.dirname(top)))
    sc.addPyFile(target)
    _shipped.add(sc.applicationId)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within it, jobs that are run hand Python so many rows at a time; for rows of a megabyte or more."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, list[str | None]]]:
    """Ranges of rows with their texts, about ``SLICE`` bytes of text at a time, one text at least.

    Only one slice is held as Python strings, so memory doesn't grow with the batch.
    """
    part = np.cumsum(pc.add(pc.fill_null(pc.binary_length(column), 0), 1).to_numpy().astype(np.int64)) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield low, high, column.slice(low, high - low).to_pylist()


def _column(values, kind: pa.DataType) -> pa.Array:
    """Computed values as an Arrow array of the declared type."""
    known = isinstance(values, (pa.Array, np.ndarray))
    return (pa.array(values) if known else pa.array(values, kind)).cast(kind)


def map_texts(df: DataFrame, make: Callable[[list[str | None]], Mapping[str, object]], columns: str,
              text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) with those that ``make(texts)`` computes.

    ``columns`` is the DDL of the new columns.  A kept column of the same name
    is replaced.  Texts reach ``make`` in small slices.
    """
    ship_package(df.sparkSession)
    new = T.StructType.fromDDL(columns)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([*(df.schema[c] for c in kept), *new])
    types = {f.name: to_arrow_type(f.dataType) for f in new}
    source = text if text in kept else "__text"
    while source != text and source in kept:
        source += "_"
    columns_in = kept if source == text else [*kept, source]
    at = columns_in.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in text_slices(batch.column(at)):
                made = make(texts)
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *(_column(made[c], t) for c, t in types.items())], [*kept, *new.names])
            pa.default_memory_pool().release_unused()

    given = df if source == text else df.withColumn(source, F.col(f"`{text}`"))
    return given.select(*(F.col(f"`{c}`") for c in columns_in)).mapInArrow(run, schema)


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def labelled_texts(rows: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str = "doc_id",
                   text: str = "text", more: Sequence[str] = ()):
    """Texts of about ``max_rows`` labelled rows at most, as a pandas frame in the order of ``key``.

    The sample of labels has a fixed size, so it is sent to the scan of the texts.
    """
    known = hash_sample(labels.filter(F.col(label).isNotNull()).select(key, label), key, max_rows)
    return rows.select(key, text, *more).join(F.broadcast(known), key).toPandas().sort_values(key)


def bucket_counts(df: DataFrame, make: Callable[[list[str | None]], np.ndarray], buckets: int,
                  text: str = "text") -> np.ndarray:
    """How often each bucket number that ``make(texts)`` returns occurs over all rows.

    Every task sends one number per bucket at most, whatever it has read.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                total += np.bincount(make(texts), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = df.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


class Sieve:
    """A bitmap of 64-bit hashes: all members pass and, while it isn't full, few others."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.astype(np.uint64, copy=False) >> np.uint64(64 - self.size)
        return (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def sieve_of(df: DataFrame, column: str, most: int = 27) -> Sieve:
    """Sieve of a column of hashes, with 16 bits for each and 2 ** ``most`` (16 MB) at most.

    Past that size more hashes pass that aren't members, so what follows must still compare exactly.
    """
    size = min(max(16, (16 * df.count()).bit_length()), most)
    place = F.shiftrightunsigned(column, 64 - size)
    bits = df.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - size}) & 63 as int))")).alias("bits")).toPandas()
    words = np.zeros(1 << (size - 6), np.uint64)
    words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return Sieve(words, size)


def sift(df: DataFrame, column: str, sieve: Sieve) -> DataFrame:
    """The rows of ``df`` whose hash in ``column`` passes the sieve; a hash is never null."""
    ship_package(df.sparkSession)
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sieve.passes(batch.column(at).to_numpy())))

    return df.mapInArrow(run, df.schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared storage and read back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` saved with a number for each row, and the name of that column, which no other has.

    The numbers stay the same however often the rows are read, and tell rows
    apart whose ids are null or repeated.
    """
    row = "row"
    while row in map(str.lower, df.columns):
        row += "_"
    return saved(df.withColumn(row, F.monotonically_increasing_id()), name), row


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``root``, the least node of its connected component, for all nodes of ``edges``.

    ``edges`` has the long columns ``a`` and ``b``.  Every round hooks the
    neighbours of each node to the least of them, which halves the distance
    to the root at least; tables are written between rounds, so a lost
    executor costs one round.  No round gathers a node's neighbours in memory.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = saved(pairs, name)
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Each node's larger neighbours, then its smaller ones, go to its least neighbour.
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.greatest("b", "m").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").union(low.select("a", F.col("m").alias("b"))).distinct())
        new = saved(small, name)
        changed = new.join(pairs, ["a", "b"], "left_anti").limit(1).count()
        if not changed and new.count() == pairs.count():
            break
        pairs = new
    return new.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        new.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
