"""Near-duplicate search: all texts whose word shingles have a Jaccard similarity of 0.8 or more.

1. Texts with the same set of ``SHINGLE``-word shingles are one class; its least
   key stands for it, and only representatives go on.
2. Representatives that agree on a band of ``ROWS`` MinHash values are compared
   value by value.  A pair is dropped as soon as the posterior probability
   that it reaches the threshold, given the values seen, falls below ``TOLERANCE``.
   Each band reports a spanning forest of the pairs left, never all pairs.
3. Within each connected component of these forests, pairs pass the same test
   and are verified by their exact similarity.  Every representative gets its
   number of links, and a forest of the verified links gives the final groups.

Large buckets and components are dealt out as pairs of blocks, so no task
holds more than two blocks, whatever the size of a group.

Letter case and punctuation don't count.  A text of fewer than ``SHINGLE``
words is one shingle.  Null texts and texts without words are similar to
nothing and form groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import components, map_texts, saved, ship_package
from areastat.llm.words import Words
from areastat.session import table_path

SHINGLE = 5
THRESHOLD = 0.8
ROWS, BANDS = 3, 21      # a pair at the threshold shares no band once in three million times
VALUES = ROWS * BANDS
STEP = 9                 # values compared between two looks at the posterior
TOLERANCE = 1e-4
SIGNATURES, SETS = 2048, 512  # representatives in a block of signatures and of shingle sets


def shingle_sets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in one array, and where each text's begin."""
    w = Words(texts)
    first, shingles = w.shingles(SHINGLE, short=True)
    order = np.lexsort((shingles, w.doc[first]))
    doc, shingles = w.doc[first][order], shingles[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return (rng.integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 1 << 63, VALUES, np.uint64))


def signatures(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """MinHash values of each text, ``VALUES`` a row; undefined for texts without shingles."""
    out = np.zeros((len(begin) - 1, VALUES), np.uint32)
    full = np.flatnonzero(np.diff(begin))
    if len(full):
        for k, (a, b) in enumerate(zip(*_permutations())):
            out[full, k] = np.minimum.reduceat((shingles * a + b) >> np.uint64(32), begin[full])
    return out


@lru_cache(maxsize=1)
def needed_matches() -> dict[int, int]:
    """Least number of equal values, by the number compared, for a pair to stay in.

    With a uniform prior, the similarity of a pair with ``m`` of ``n`` equal values
    has a Beta(m + 1, n - m + 1) distribution; its part above the threshold is a binomial sum.
    """
    def above(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * THRESHOLD ** k * (1 - THRESHOLD) ** (n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if above(m, n) >= TOLERANCE) for n in range(STEP, VALUES + 1, STEP)}


def survivors(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places at which rows of two signature arrays may still reach the threshold."""
    alive, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n, least in needed_matches().items():
        equal = equal + (a[alive, n - STEP:n] == b[alive, n - STEP:n]).sum(axis=1)
        keep = equal >= least
        alive, equal = alive[keep], equal[keep]
    return alive


class Forest:
    """Union-find over the members of one group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, i: int, others: np.ndarray) -> np.ndarray:
        """Link ``i`` to ``others``; returns those that weren't connected to it yet, one of each tree."""
        roots, one = np.unique(self.root[others], return_index=True)
        fresh = roots != self.root[i]
        self.root[np.isin(self.root, roots[fresh])] = self.root[i]
        return others[one[fresh]]


def in_blocks(members: DataFrame, group: str, size: int) -> DataFrame:
    """``members`` dealt out so that each two of one group meet in one ``part``.

    Groups of up to ``size`` are one part.  Larger ones are cut into blocks by a
    hash of ``node``, and each pair of blocks is a part; ``side`` is the block's place in it.
    """
    sizes = members.groupBy(group).count().filter("count > 1").select(
        group, F.ceil(F.col("count") / size).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, group).withColumn("own", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(*members.columns, F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
                        .alias("side"))


def by_part(df: DataFrame, compare: Callable[[list[np.ndarray | list]], list[tuple]], schema: str) -> DataFrame:
    """``compare`` called once for each ``part`` with its columns but ``part``; parts stream through one at a time."""
    ship_package(df.sparkSession)
    names = [c for c in df.columns if c != "part"]
    fields = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            parts, at = batch.column(0).to_numpy(), 0
            cuts = np.flatnonzero(np.diff(parts)) + 1
            out = []
            for cut in [*cuts.tolist(), len(parts)]:
                if held and parts[at] != part:
                    out += compare([pa.chunked_array(c).combine_chunks() for c in zip(*held)])
                    held = []
                part = parts[at]
                held.append(batch.slice(at, cut - at).columns[1:])
                at = cut
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], fields)
        out = compare([pa.chunked_array(c).combine_chunks() for c in zip(*held)]) if held else []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], fields)

    return df.repartition("part").sortWithinPartitions("part").select("part", *names).mapInArrow(run, schema)


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), VALUES)


def link_signatures(columns: list) -> list[tuple]:
    """Spanning forest of the pairs of one part that survive the incremental comparison."""
    node, side, sigs = columns[0].to_numpy(), columns[1].to_numpy(), _values(columns[2])
    if len(node) == 2:
        if side[0] != side[1] or side[0] == 0:
            return [(int(node[0]), int(node[1]))] if len(survivors(sigs[:1], sigs[1:])) else []
        return []
    forest, out = Forest(len(node)), []
    for i in range(len(node) - 1):
        others = i + 1 + np.flatnonzero((forest.root[i + 1:] != forest.root[i])
                                        & ((side[i + 1:] != side[i]) | (side[i] == 0)))
        if len(others):
            others = others[survivors(np.broadcast_to(sigs[i], (len(others), VALUES)), sigs[others])]
            out += [(int(node[i]), int(node[j])) for j in forest.join(i, others)]
    return out


def link_sets(columns: list) -> list[tuple]:
    """Links of each representative in one part, and a spanning forest of them.

    Rows are (a, b, links): a forest's edge with no links, or a representative
    twice with its number of links.
    """
    node, side, sigs = columns[0].to_numpy(), columns[1].to_numpy(), _values(columns[2])
    sets = [np.frombuffer(s, np.uint64) for s in columns[3].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    names, ids = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    held, links, forest, out = np.zeros(len(names), bool), np.zeros(len(node), np.int64), Forest(len(node)), []
    for i in range(len(node) - 1):
        others = i + 1 + np.flatnonzero((side[i + 1:] != side[i]) | (side[i] == 0))
        others = others[survivors(np.broadcast_to(sigs[i], (len(others), VALUES)), sigs[others])]
        if not len(others):
            continue
        own = ids[begin[i]:begin[i + 1]]
        held[own] = True
        common = np.array([np.count_nonzero(held[ids[begin[j]:begin[j + 1]]]) for j in others])
        held[own] = False
        others = others[common >= THRESHOLD * (sizes[i] + sizes[others] - common) - 1e-9]
        links[i] += len(others)
        links[others] += 1
        out += [(int(node[i]), int(node[j]), 0) for j in forest.join(i, others)] if len(others) else []
    return out + [(int(node[i]), int(node[i]), int(links[i])) for i in np.flatnonzero(links)]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` (least key of its group), ``same_as`` (least key with equal shingles) and ``n_links``.

    ``key`` is a number and identifies a row.  ``n_links`` counts the other shingle sets
    that are similar to the row's own.
    """
    def summary(texts):
        shingles, begin = shingle_sets(texts)
        sigs = signatures(shingles, begin)
        # Two sums over a set tell it from all others, whatever the order.
        sums = [np.add.reduceat(np.append(x, np.uint64(0)), begin[:-1]) for x in (
            shingles, (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))]
        full = np.diff(begin) > 0
        return {"set": [b"%016x%016x" % (a, b) if f else None for a, b, f in zip(*(s.tolist() for s in sums), full)],
                "signature": [s.tobytes() for s in sigs]}

    summaries = saved(map_texts(docs.select(F.col(key).alias("node"), text), summary,
                                "set binary, signature binary", text, ["node"]), "signatures")
    same = summaries.filter("set is not null").groupBy("set").agg(F.min("node").alias("rep"))
    reps = summaries.join(same.select(F.col("rep").alias("node")), "node", "left_semi").select("node", "signature")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("signature", k * (4 * ROWS) + 1, F.lit(4 * ROWS))))
    keys = reps.select("node", F.explode(bands).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = keys.join(shared, "bucket").join(reps, "node")
    forest = by_part(in_blocks(buckets, "bucket", SIGNATURES).select("part", "node", "side", "signature"),
                     link_signatures, "a long, b long")
    loose = saved(components(forest), "candidates")

    def sets(texts):
        shingles, begin = shingle_sets(texts)
        return {"shingles": [shingles[a:b].tobytes() for a, b in zip(begin, begin[1:])]}

    texts = docs.select(F.col(key).alias("node"), text).join(loose, "node")
    members = map_texts(texts, sets, "shingles binary", text, ["node", "root"]).join(reps, "node")
    links = saved(by_part(in_blocks(members, "root", SETS).select("part", "node", "side", "signature", "shingles"),
                          link_sets, "a long, b long, links long"), "links")
    groups = components(links.filter("a <> b"))
    counts = links.filter("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("n_links"))

    # One row for each shingle set, written so that the last join can split a set of many copies.
    classes = saved(same.join(groups.select(F.col("node").alias("rep"), "root"), "rep", "left")
                    .join(counts, "rep", "left"), "classes")
    return summaries.select("node", "set").join(classes, "set", "left").select(
        F.col("node").alias(key), F.coalesce("root", "rep", "node").alias("class_id"),
        F.coalesce("rep", "node").alias("same_as"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates and number of links of every document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


def keep_first(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the least ``doc_id``, whether ids are null or repeated."""
    numbered = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered, "__row").select("__row", "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "__row")).alias("first")
    kept = groups.join(numbered.select("__row", "doc_id"), "__row").groupBy("class_id").agg(first).select("first.__row")
    return numbered.join(kept, "__row", "left_semi").select(docs.columns)
