"""Passages that occur more than once, found with a family of sampled suffix arrays.

A byte is repeated if it lies in a string of ``LENGTH`` bytes that also starts
at another place, in the same text or in another one.  Overlaps count.

1. Suffixes are sampled so that equal strings are sampled alike: each string of
   ``LENGTH`` bytes picks its least hashed ``GRAM``, and starts are taken at steps of
   ``BLOCK`` bytes before it.  One suffix stands for the ``BLOCK`` strings that start
   up to it, and its ``key`` hashes the bytes that all of them share.
2. Texts are indexed in batches.  A batch's suffixes, sorted by key, are a new
   level.  It is merged with the levels of its own size, as in a binary
   counter, so a suffix is rewritten once for each doubling.  Levels of other
   sizes are scanned against it.  A key found twice marks a match that is long enough to look at.
3. Suffixes that agree in all strings they stand for are repeated as a whole.
   Where a match begins or ends inside a block, the block is split and its parts are compared again.

Suffixes are sorted by the hash of their beginning and not by its letters, which
also brings equal beginnings together.  Texts are told apart by a digest, so copies
of a text are indexed like one text and count as repeated.  Null texts and texts
of fewer than ``LENGTH`` bytes have no repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import saved, ship_package, sieve_of, sift, text_slices
from areastat.llm.words import BASE, BASE_INVERSE, SLICE, mix, powers
from areastat.session import table_path

LENGTH = 400
GRAM = 16
BLOCK = 128
SPLITS = (16, 1)  # strings that a suffix stands for after each split of a block
BATCHES = 4
SPAN = "struct<begin: long, end: long>"
SUFFIX = "digest binary, place long, key long, whole long"


class Hashes:
    """Hashes of all spans of a byte string; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(powers(BASE, len(raw)) * raw, out=self.sums[1:])

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * powers(BASE_INVERSE, len(self.sums))[begin])

    def grams(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * powers(BASE_INVERSE, len(self.sums))[:n])


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of aligned blocks."""
    n = len(values) - width + 1
    rows = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    rows.ravel()[:len(values)] = values
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _strips(texts: Sequence[bytes]) -> Iterator[list[tuple[int, int, int]]]:
    """(text, first start, end of starts) in groups of about ``SLICE`` bytes, so long texts need no more memory."""
    group, size = [], 0
    for k, t in enumerate(texts):
        for low in range(0, len(t) - LENGTH + 1, SLICE):
            group.append((k, low, min(low + SLICE, len(t) - LENGTH + 1)))
            size += group[-1][2] - low
            if size >= SLICE:
                yield group
                group, size = [], 0
    if group:
        yield group


def _contents(hashes: Hashes, place: np.ndarray, length: np.ndarray | int, size: int, shift: np.ndarray | int = 0):
    """``key`` and ``whole`` of the suffixes at ``place`` of texts of ``length`` bytes, which stand for ``size`` strings.

    ``key`` hashes the bytes that the strings share, ``whole`` all their bytes and how many of them the text holds.
    ``hashes`` has the byte at ``place`` at ``place + shift``.
    """
    low, high = np.maximum(place - size + 1, 0), np.minimum(place, length - LENGTH)
    clipped = ((low - place + size - 1) * size + place - high).astype(np.uint64)
    shared = hashes.spans(place + shift, np.minimum(place - size + 1, length - LENGTH) + LENGTH + shift)
    return shared, hashes.spans(low + shift, high + LENGTH + shift) + clipped * np.uint64(BASE)


def sample_suffixes(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, place, ``key`` and ``whole`` of the sampled suffixes.

    The suffix at ``place`` stands for the strings that start at the ``BLOCK`` places up to it.
    """
    for group in _strips(texts):
        text, low, high = map(np.array, zip(*group))
        sizes = np.array([len(texts[k]) for k in text])
        first = np.maximum(low - BLOCK + 1, 0)  # byte of the text at which the strip's copy begins
        parts = [texts[k][f:h + LENGTH + BLOCK] for k, f, h in zip(text, first, high)]
        begin = np.cumsum([0, *map(len, parts)])[:-1]
        hashes = Hashes(b"".join(parts))
        grams = hashes.grams(GRAM)
        ordered = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
        start = np.concatenate([np.arange(l - f + b, h - f + b) for l, h, f, b in zip(low, high, first, begin)])
        anchor = (window_least(ordered, LENGTH - GRAM + 1)[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        chosen = np.zeros(len(hashes.sums) + BLOCK, bool)
        chosen[start + (anchor - start) % BLOCK] = True
        at = np.flatnonzero(chosen)
        strip = np.searchsorted(begin, at, "right") - 1
        place = at - begin[strip] + first[strip]
        yield (text[strip], place, *_contents(hashes, place, sizes[strip], BLOCK, at - place))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def suffixes_of(texts: DataFrame) -> DataFrame:
    """Sampled suffixes of ``texts`` (digest, text as bytes)."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, given in text_slices(batch.column(1)):
                digests = batch.column(0).slice(low, high - low)
                for text, place, key, whole in sample_suffixes(given):
                    yield pa.RecordBatch.from_arrays([digests.take(pa.array(text)), pa.array(place), _signed(key),
                                                      _signed(whole)], ["digest", "place", "key", "whole"])

    return texts.select("digest", "text").mapInArrow(run, SUFFIX)


@dataclass
class Level:
    """Keys of ``batches`` batches in order, with the number of suffixes of each."""

    batches: int
    keys: DataFrame


class SuffixIndex:
    """Levels of sorted suffix keys, the largest first; no two have the same size."""

    def __init__(self):
        self.levels: list[Level] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index one more batch and merge levels of equal size."""
        size, parts = 1, [suffixes.select("key", F.lit(1).cast("long").alias("n"))]
        while self.levels and self.levels[-1].batches == size:
            parts.append(self.levels.pop().keys)
            size *= 2
        merged = reduce(DataFrame.unionByName, parts).groupBy("key").agg(F.sum("n").alias("n"))
        self.levels.append(Level(size, saved(merged.sortWithinPartitions("key"), "level")))

    def repeated(self) -> DataFrame:
        """Keys that occur more than once, inside a level or in two of them."""
        found = [level.keys.filter("n > 1").select("key") for level in self.levels]
        found += [small.keys.select("key").join(large.keys.select("key"), "key", "left_semi")
                  for k, small in enumerate(self.levels) for large in self.levels[:k]]
        return reduce(DataFrame.union, found).distinct()


def split_blocks(blocks: DataFrame, texts: DataFrame, size: int, steps: int) -> DataFrame:
    """Suffixes that stand for ``size`` strings each, ``steps`` of them for every suffix (digest, place) in ``blocks``."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column(1)[row].as_py()
                place = batch.column(2).slice(row, 1).flatten().to_numpy()
                place = np.unique(place[:, None] - size * np.arange(steps))
                # Suffixes all of whose strings begin before the text or end behind it stand for nothing.
                place = place[(place >= 0) & (place - size + 1 <= len(data) - LENGTH)]
                key, whole = _contents(Hashes(data), place, len(data), size)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([row] * len(place))), pa.array(place),
                                                  _signed(key), _signed(whole)], ["digest", "place", "key", "whole"])

    wanted = saved(blocks.groupBy("digest").agg(F.collect_list("place").alias("places")), "places")
    return _with_text(wanted, texts).select("digest", "text", "places").mapInArrow(run, SUFFIX)


def _short(digest: str = "digest") -> F.Column:
    return F.xxhash64(digest)


def _with_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``rows``, one for each digest, with their text; other texts aren't shuffled, and copies once."""
    wanted = sieve_of(rows.select(_short().alias("hash")), "hash")
    found = sift(texts.withColumn("hash", _short()), "hash", wanted).drop("hash").dropDuplicates(["digest"])
    return rows.join(found, "digest")


def cut(data: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[list[dict[str, int]], bytes]:
    """The union of the spans in order, and the bytes outside it."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
    spans = list(zip(begin[new].tolist(), reach[np.append(new[1:], len(begin)) - 1].tolist()))
    kept, at = [], 0
    for low, high in spans:
        kept.append(data[at:low])
        at = high
    return [{"begin": b, "end": e} for b, e in spans], b"".join([*kept, data[at:]])


def _cut_texts(marks: DataFrame, texts: DataFrame) -> DataFrame:
    ship_package(texts.sparkSession)
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = batch.column(2).slice(row, 1).flatten()
                data = batch.column(1)[row].as_py()
                spans, kept = cut(data, found.field("begin").to_numpy(), np.minimum(found.field("end").to_numpy(), len(data)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([spans], kind),
                                                  pa.array([kept], pa.binary())], ["digest", "removed", "kept"])

    spans = saved(marks.groupBy("digest").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "spans")
    return _with_text(spans, texts).select("digest", "text", "spans").mapInArrow(
        run, f"digest binary, removed array<{SPAN}>, kept binary")


def digest_of(text: str = "text") -> F.Column:
    return F.unhex(F.md5(F.col(text)))


def compare_blocks(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The suffixes whose strings are all repeated, and those to split because only some may be.

    Of suffixes that stand for the same strings, one is split.
    """
    where = F.struct("digest", "place")
    kinds = saved(suffixes.groupBy("key", "whole").agg(F.min(where).alias("first"), F.max(where).alias("last")), "kinds")
    mixed = (kinds.groupBy("key").agg(F.count("*").alias("n"), F.max(F.expr("first = last")).alias("single"))
             .filter("single and n > 1"))
    return (suffixes.join(kinds.filter("first <> last"), ["key", "whole"], "left_semi"),
            kinds.join(mixed, "key", "left_semi").select("first.*"))


def repeated_passages(docs: DataFrame, text: str = "text", batches: int = BATCHES) -> DataFrame:
    """``digest``, ``removed`` (spans of bytes) and ``kept`` (the other bytes) of each distinct text with a repeat."""
    long = docs.filter(F.octet_length(text) >= LENGTH).select(digest_of(text).alias("digest"), F.col(text).cast("binary").alias("text"))
    suffixes = saved(suffixes_of(long), "suffixes")
    index = SuffixIndex()
    for k in range(batches):
        index.add(suffixes.filter(F.pmod(_short(), F.lit(batches)) == k))
    repeated = saved(index.repeated(), "repeated")

    likely = saved(sift(suffixes, "key", sieve_of(repeated, "key")).join(repeated, "key", "left_semi"), "likely")
    marks, size = [], BLOCK
    for smaller in (*SPLITS, 0):
        whole, blocks = compare_blocks(likely)
        marks.append(whole.select("digest", F.greatest(F.col("place") - size + 1, F.lit(0)).alias("begin"),
                                  (F.col("place") + LENGTH).alias("end")))
        if smaller:
            likely = saved(split_blocks(blocks, long, smaller, size // smaller), "likely")
            size = smaller

    copies = (long.groupBy("digest").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size"))
              .filter("n > 1").select("digest", F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end")))
    # Spans past the end of a text come from blocks that the text only holds in part.
    return _cut_texts(reduce(DataFrame.union, marks, copies), long)


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without repeated passages in ``text``; U+FFFD stands for a character that was cut in two."""
    cuts = repeated_passages(docs, text).select(F.col("digest").alias("__digest"), F.col("kept").alias("__kept"))
    joined = docs.withColumn("__digest", digest_of(text)).join(cuts, "__digest", "left")
    left = F.when(F.col("__kept").isNull(), F.col(text)).otherwise(F.make_valid_utf8(F.col("__kept").cast("string")))
    return joined.select(*(left.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))


def measure_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and digest of what is left of every document without its repeated passages."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = repeated_passages(docs).select(
        "digest", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("sha"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"]).alias("n_removed"))
    rows = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest_of().alias("digest"),
                       F.sha2("text", 256).alias("whole"))
    return rows.join(cuts, "digest", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"), F.coalesce("sha", "whole").alias("kept_sha256"))
