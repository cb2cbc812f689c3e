"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, taken modulo two primes, answers whether
any two spans are equal in constant time, and a binary search over the span
length finds how far two texts agree from given places.

A fingerprint holds the hash of the whole text and, for each of ``BINS``
classes of spans of ``SPAN`` characters, the least span hash.  The share of
equal classes estimates how many spans two texts have in common.  Null and
empty texts share one fingerprint.  A text shorter than a span is one span.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.llm.frames import ship_package, text_slices
from areastat.llm.words import slices

PRIMES = ((2147483647, 1000003), (2147483629, 69069069))  # modulus and base
SPAN = 12
BINS = 128
NONE = 0xFFFF  # class without a span
ROWS = 1000    # texts in a range of keys
RANGES = 4096  # ranges at most
FIRST = -(1 << 63)  # place of null keys


@lru_cache(maxsize=8)
def _powers(prime: int, base: int, size: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out


class Prefixes:
    """Prefix hashes of a sequence of code points."""

    def __init__(self, points: np.ndarray):
        self.size = len(points)
        room = 1 << max(19, self.size.bit_length())
        self.sums, self.shift = [], []
        for prime, base in PRIMES:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum((points + np.uint64(1)) * _powers(prime, base, room)[:self.size] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums)
            self.shift.append(_powers(prime, pow(base, -1, prime), room))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each span; equal spans have equal hashes wherever they stand and in whichever text."""
        out = np.zeros(len(start), np.uint64)
        for (prime, _), sums, shift in zip(PRIMES, self.sums, self.shift):
            p = np.uint64(prime)
            out = out << np.uint64(31) | (sums[end] - sums[start]) % p * shift[start] % p
        return out


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def common_extension(a: Prefixes, i, b: Prefixes, j, room=None) -> np.ndarray:
    """How many characters agree from places ``i`` of one text and ``j`` of another on.

    Places may be single or arrays.  ``room`` limits the answers; by default
    they end with either text.  All binary searches advance together.
    """
    i, j = np.atleast_1d(i), np.atleast_1d(j)
    high = np.minimum(a.size - i, b.size - j) if room is None else np.array(room, np.int64)
    low = np.zeros_like(high)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = a.spans(i, i + middle) == b.spans(j, j + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def common_heads(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Length of the beginning that each text of ``a`` shares with its counterpart in ``b``."""
    points = [code_points(t) for pair in zip(a, b) for t in pair]
    sizes = np.array([len(p) for p in points], np.int64)
    begin = np.cumsum(sizes) - sizes
    both = Prefixes(np.concatenate(points))
    return common_extension(both, begin[::2], both, begin[1::2], np.minimum(sizes[::2], sizes[1::2]))


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """One hexadecimal string for each text; 16 digits for the whole text, then 4 for each class."""
    points = [code_points(t) for t in texts]
    sizes = np.array([len(p) for p in points], np.int64)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    prefixes = Prefixes(np.concatenate(points) if points else np.zeros(0, np.uint64))
    whole = prefixes.spans(begin[:-1], begin[1:]) ^ sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    spans = np.where(sizes > 0, np.maximum(sizes - SPAN + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts)), spans)
    start = np.arange(len(doc)) + np.repeat(begin[:-1] - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans)
    h = prefixes.spans(start, np.minimum(start + SPAN, begin[doc + 1])) * np.uint64(0x9E3779B97F4A7C15)
    least = np.full(len(texts) * BINS, 1 << 63, np.uint64)
    np.minimum.at(least, doc * BINS + (h >> np.uint64(57)).astype(np.int64), h & np.uint64((1 << 57) - 1))
    # The lower digits of the least hash are even, those of its upper end are not.
    digits = np.where(least == 1 << 63, NONE, (least * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)) % NONE)
    rows = digits.astype(">u2").tobytes().hex()
    return [f"{w:016x}{rows[k * BINS * 4:(k + 1) * BINS * 4]}" for k, w in enumerate(whole)]


def likeness(a: str, b: str) -> float:
    """Estimated share of the spans of two texts that both have; 1 for equal texts."""
    if a[:16] == b[:16]:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s[16:]), ">u2") for s in (a, b))
    either = (x != NONE) | (y != NONE)
    return float(((x == y) & either).sum() / max(1, either.sum()))


def add_fingerprints(df: DataFrame, names: Mapping[str, str],
                     pairs: Mapping[str, tuple[str, str]] | None = None,
                     heads: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """``df`` with the fingerprint of each text column in ``names`` in its place, under the name given there.

    ``pairs`` names further columns with the likeness of two of the text columns,
    ``heads`` those with the number of characters that two of them begin with alike.
    All columns are done in one pass, and texts that several of them hold are hashed once.
    """
    ship_package(df.sparkSession)
    pairs, heads = pairs or {}, heads or {}
    kept = [c for c in df.columns if c not in names]
    schema = df.select(*kept).schema
    for name in names.values():
        schema = schema.add(name, "string")
    for name in pairs:
        schema = schema.add(name, "double")
    for name in heads:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, _ in text_slices(batch.column(len(kept))):
                rows = batch.slice(low, high - low)
                texts = {c: [t or "" for t in rows.column(len(kept) + k).to_pylist()] for k, c in enumerate(names)}
                distinct = list(dict.fromkeys(t for column in texts.values() for t in column))
                known = {}
                for begin, end in slices(distinct):
                    known.update(zip(distinct[begin:end], fingerprints(distinct[begin:end])))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:len(kept)], *(pa.array([known[t] for t in column], pa.string()) for column in texts.values()),
                     *(pa.array([likeness(known[a], known[b]) for a, b in zip(texts[x], texts[y])], pa.float64())
                       for x, y in pairs.values()),
                     *(pa.array(np.concatenate([common_heads(texts[x][i:j], texts[y][i:j]) for i, j in slices(texts[x])]))
                       for x, y in heads.values())], schema.names)

    return df.select(*kept, *names).mapInArrow(run, schema)


def with_next(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with ``next_text``, the text of the next row by ``key``; the last row gets that of the first.

    Null keys come first, and rows of one key follow each other by the hash of
    their texts.  Ranges of keys hold about equally many rows.  The first row
    of each range is also dealt to the range before it, so no range has to see
    another.
    """
    n = df.count()
    if not n:
        return df.withColumn("next_text", F.col(text))
    rows = df.withColumn("__key", F.coalesce(F.col(key).cast("long"), F.lit(FIRST)))
    steps = min(RANGES, max(1, n // ROWS)).bit_length()
    cuts = rows.agg(F.percentile_approx("__key", [k / 2 ** steps for k in range(1, 2 ** steps)], 20000)).first()[0]
    bounds = F.array(*map(F.lit, cuts))
    place = F.aggregate(F.array(*(F.lit(2 ** k) for k in reversed(range(steps)))), F.lit(0),
                        lambda i, s: F.when(F.element_at(bounds, i + s) <= F.col("__key"), i + s).otherwise(i))
    ranged = rows.withColumn("__range", place)
    firsts = sorted(ranged.groupBy("__range").agg(F.min("__key")).collect())
    before = F.create_map(*(F.lit(x) for k, (_, first) in enumerate(firsts) for x in (first, firsts[k - 1][0])))
    heads = rows.filter(F.col("__key").isin([first for _, first in firsts])).withColumn("__range", before[F.col("__key")])
    dealt = ranged.withColumn("__head", F.lit(0)).unionByName(heads.withColumn("__head", F.lit(1)))
    order = Window.partitionBy("__range").orderBy("__head", "__key", F.xxhash64(text))
    return dealt.withColumn("next_text", F.lead(text).over(order)).filter("__head = 0").drop("__key", "__range", "__head")
