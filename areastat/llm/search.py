"""Ranked lexical search: the best documents of the corpus for each query text.

Every shard of documents has a posting list for each query term: the documents that
hold it, with the term's impact on their score.  A sparse table over the list
tells the largest impact in any range of documents at once.  The sum of these answers
bounds the score of every document in an interval.  A search takes the intervals
with the highest bounds first, scores the document of the largest single impact and
splits the interval there.  It ends when no interval left can reach the best
documents found, in this shard or an earlier one of the task.

Terms are runs of letters, digits and characters outside ASCII in lower case.  A
term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) and its impact
10**9 * tf div (1000 * tf + 12 * m), with m = 75 + 25 * n * N div L for a document of ``n``
terms; all of it integers.  Documents without terms, null ones included, aren't counted in N and never found.
Queries without terms find nothing.  Equal scores go by ascending key, a null key last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from areastat.llm.frames import ship_package, text_slices
from areastat.llm.words import Words
from areastat.session import table_path

TOP = 20
QUERIES = 1000         # searched at a time
SHARD = 1 << 24        # bytes of text
WAVE = 64              # intervals split at a time
LAST = (1 << 63) - 1   # stands for a null key


@dataclass
class Queries:
    """Query texts as numbers of their distinct terms; ``counts`` says how often a query repeats each."""

    terms: np.ndarray  # sorted hashes
    numbers: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> Queries:
        w = Words(texts)
        terms, number = np.unique(w.hashes, return_inverse=True)
        found = [np.unique(number[a:b], return_counts=True) for a, b in zip(w.bounds, w.bounds[1:])]
        return cls(terms, [n for n, _ in found], [c for _, c in found])

    def postings(self, texts: Sequence[str | None]) -> tuple[np.ndarray, ...]:
        """Terms of each text, and text number, term number and occurrences of the query terms in them."""
        w = Words(texts)
        hashes = w.hashes
        at = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
        held = np.flatnonzero(self.terms[at] == hashes) if len(self.terms) else np.zeros(0, np.int64)
        pairs, tf = np.unique(w.doc[held] * len(self.terms) + at[held], return_counts=True)
        size = max(1, len(self.terms))
        return np.diff(w.bounds), pairs // size, pairs % size, tf


@dataclass
class Scoring:
    """Documents with terms, all their terms, and the weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray


def measure_corpus(docs: DataFrame, queries: Queries, text: str = "text") -> Scoring:
    """Counts over all documents; a task sends one row for each query term at most."""
    ship_package(docs.sparkSession)
    size = len(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                lengths, _, term, _ = queries.postings(texts)
                total[:size] += np.bincount(term, minlength=size)
                total[size:] += (np.count_nonzero(lengths), lengths.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(total)], ["place", "n"])

    rows = docs.select(text).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size + 2, np.int64)
    total[rows["place"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    n = int(total[size])
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in total[:size].tolist()]
    return Scoring(n, int(total[size + 1]), np.array(weights, np.int64))


class Best:
    """The ``top`` documents of one query so far; ``least`` is the score that a further one needs."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.scores, self.keys = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        new = scores >= self.least
        if not new.any():
            return
        scores, keys = np.concatenate([self.scores, scores[new]]), np.concatenate([self.keys, keys[new]])
        order = np.lexsort((keys, -scores))[:self.top]
        self.scores, self.keys = scores[order], keys[order]
        if len(order) == self.top:
            self.least = max(1, int(self.scores[-1]))


class Shard:
    """Posting lists of some documents, one behind the other, with sparse tables over their impacts."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, scoring: Scoring):
        m = 75 + 25 * lengths * scoring.documents // max(1, scoring.length)
        impact = 10 ** 9 * tf // (1000 * tf + 12 * m[doc])
        # Documents with the same strongest term stand together, so that few intervals hold a rare term.
        strongest = np.zeros(len(keys), np.int64)
        order = np.argsort(impact * scoring.weights[term], kind="stable")
        strongest[doc[order]] = term[order]
        place = np.argsort(strongest, kind="stable")
        self.keys, self.size = keys[place], len(keys)
        moved = np.empty(len(keys), np.int64)
        moved[place] = np.arange(len(keys))
        where = term * self.size + moved[doc]
        order = np.argsort(where)
        self.where, self.impact = where[order], impact[order]
        self.begin = np.searchsorted(self.where, np.arange(len(scoring.weights) + 1) * self.size)
        # Level j holds the place of the largest impact among 2 ** j postings from each place on.
        self.levels = [np.arange(len(order), dtype=np.int32)]
        for j in range(int(np.diff(self.begin).max(initial=1)).bit_length() - 1):
            a = self.levels[-1]
            b = np.concatenate([a[1 << j:], a[len(a) - min(len(a), 1 << j):]])
            self.levels.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.levels = np.stack(self.levels)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the largest impact in each range of postings; the range isn't empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        a, b = self.levels[level, low], self.levels[level, high - (1 << level)]
        return np.where(self.impact[a] >= self.impact[b], a, b)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the shard's documents that belong to the ``best`` for a query."""
        held = np.flatnonzero(self.begin[terms + 1] > self.begin[terms])
        if not len(held):
            return
        terms, weights = terms[held], weights[held]
        low, high = self.begin[terms][None], self.begin[terms + 1][None]
        bound, split = self._bounds(low, high, weights)
        while len(bound):
            first = np.argpartition(-bound, WAVE)[:WAVE] if len(bound) > WAVE else np.arange(len(bound))
            wanted = terms * self.size + split[first][:, None]
            at = np.searchsorted(self.where, wanted)
            hit = self.where[np.minimum(at, len(self.where) - 1)] == wanted
            best.add((self.impact[np.minimum(at, len(self.where) - 1)] * hit) @ weights, self.keys[split[first]])
            new_low, new_high = np.concatenate([low[first], at + hit]), np.concatenate([at, high[first]])
            new_bound, new_split = self._bounds(new_low, new_high, weights)
            bound[first] = 0
            bound, split = np.concatenate([bound, new_bound]), np.concatenate([split, new_split])
            keep = bound >= best.least
            low, high = np.concatenate([low, new_low])[keep], np.concatenate([high, new_high])[keep]
            bound, split = bound[keep], split[keep]

    def _bounds(self, low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that a document can score in each interval, and the document with the largest single part of it."""
        row, column = np.nonzero(high > low)
        at = self.largest(low[row, column], high[row, column])
        part = np.zeros(low.shape, np.int64)
        part[row, column] = self.impact[at] * weights[column]
        document = np.zeros(low.shape, np.int64)
        document[row, column] = self.where[at] % self.size
        return part.sum(axis=1), document[np.arange(len(low)), part.argmax(axis=1)]


def _search(docs: DataFrame, items: list[str | None], top: int, key: str, text: str) -> DataFrame:
    """Candidates (item, doc_id, score) of each task for the query texts ``items``; ``item`` is a text's number."""
    queries = Queries.of(items)
    scoring = measure_corpus(docs, queries, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size = [Best(top) for _ in items], [], 0

        def search() -> None:
            offsets = np.cumsum([0, *(len(h[0]) for h in held)])
            doc = np.concatenate([h[2] + o for h, o in zip(held, offsets)])
            keys, lengths, _, term, tf = (np.concatenate(c) for c in zip(*held))
            if len(doc):
                shard = Shard(keys, lengths, doc, term, tf, scoring)
                for b, numbers, counts in zip(best, queries.numbers, queries.counts):
                    shard.search(numbers, scoring.weights[numbers] * counts, b)

        for batch in batches:
            for low, high, texts in text_slices(batch.column(1)):
                keys = batch.column(0).slice(low, high - low).fill_null(LAST).to_numpy()
                held.append((keys, *queries.postings(texts)))
                size += sum(map(len, filter(None, texts)))
                if size >= SHARD:
                    search()
                    held, size = [], 0
        if held:
            search()
        for k, b in enumerate(best):
            if len(b.keys):
                keys = pa.array(b.keys, mask=b.keys == LAST)
                yield pa.RecordBatch.from_arrays([pa.array([k] * len(keys)), keys, pa.array(b.scores)], ["item", "doc_id", "score"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, "item long, doc_id long, score long")


def _first(rows: DataFrame, top: int, *group: str | F.Column) -> DataFrame:
    order = Window.partitionBy("item", *group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` rows of ``docs`` for each row of ``items``.

    ``key`` is a number.  Blocks of about ``QUERIES`` items are searched one after the other.
    """
    spark = docs.sparkSession
    names = StructType([StructField("item", LongType()), StructField("item_id", items.schema[item_id].dataType)])
    blocks = max(1, -(-items.count() // QUERIES))
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block).select(item_id, item_text).collect()
        best = _search(docs, [t for _, t in rows], top, key, text)
        # Tasks send their best; ranking them in parts first keeps each group small.
        ranked = _first(_first(best, top, F.pmod(F.xxhash64("doc_id"), F.lit(64))), top)
        found.append(ranked.join(spark.createDataFrame([(k, i) for k, (i, _) in enumerate(rows)], names), "item")
                     .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))
