"""Phrases whose words stand together more often than their parts suggest.

Texts of one language are gathered into shards of about ``SHARD`` bytes.  Each
shard becomes an FM-index over word numbers: the Burrows-Wheeler transform of its
word sequence, with suffixes sorted by their first words only, as deep as
phrases get.  All suffixes that begin with a phrase form an interval of
the index.  Extending the intervals by the words in front of them lists the
next longer phrases with their counts, which are summed over the shards.  A
phrase extended to the right is its tail extended to the left, so one index tells both.

A phrase can only be frequent if its parts are.  So one length is counted after
the other, and shards extend only phrases that are frequent in all of them together.

Null texts are empty and a null language is ``und``.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.llm.frames import Sieve, rows_at_once, saved, ship_package, sieve_of, text_slices
from areastat.llm.repeats import Hashes
from areastat.llm.words import BASE, LOWER, mix
from areastat.session import table_path

LONGEST = 4            # words in a phrase
LEAST = 30             # occurrences
SHARD = 1 << 20        # bytes of text
TOP = 2000             # phrases of each language
COVERED = 80           # percent of a phrase's occurrences that a longer phrase must have to replace it
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IS_WORD = ~IS_BREAK & ~np.isin(np.arange(256), list(BLANKS))
INDEX = "lang string, words array<struct<word: string, n: long>>, transform binary"


def lang_seed(lang: str) -> int:
    """Tells the words of one language from those of another."""
    return zlib.crc32(lang.encode()) << 32 | len(lang)


def word_hashes(text: Hashes, begin: np.ndarray, end: np.ndarray, seed: np.ndarray) -> np.ndarray:
    return mix(text.spans(begin, end) + mix(seed))


def hash_words(words: pa.Array, langs: Sequence[str]) -> np.ndarray:
    """Hashes of an array of words; ``langs`` has one language for each or one for all."""
    if not len(words):
        return np.zeros(0, np.uint64)
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    end = np.cumsum(sizes)
    text = Hashes("".join(words.to_pylist()).encode())
    return word_hashes(text, end - sizes, end, np.array([lang_seed(name) for name in langs], np.uint64))


def number_type(words: int) -> np.dtype:
    """The smallest type for the numbers of so many words."""
    return np.min_scalar_type(words)


def build_index(texts: Sequence[bytes], lang: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, their counts, and the transform of the sequence of word numbers.

    Number 0 ends a run of words without a break; the words follow from 1 on.
    """
    data = b"\n".join([*texts, b""]).translate(LOWER)
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(IS_WORD[raw], prepend=False, append=False))
    start, end = edges[0::2], edges[1::2]
    hashes, first, number, counts = np.unique(word_hashes(Hashes(data), start, end, np.array([lang_seed(lang)], np.uint64)),
                                              return_index=True, return_inverse=True, return_counts=True)
    breaks = np.cumsum(IS_BREAK[raw])[start] if len(start) else start
    new = np.flatnonzero(np.diff(breaks, prepend=-1))
    sequence = np.insert(number + 1, new, 0)
    after = [np.roll(sequence, -k) for k in range(LONGEST - 1)]
    if len(hashes) < 1 << 21 and LONGEST <= 4:
        order = np.argsort(reduce(lambda key, word: key << 21 | word, after))
    else:
        order = np.lexsort(after[::-1])
    words = [data[start[i]:end[i]] for i in first]
    return words, counts, sequence[order - 1].astype(number_type(len(words)))


def index_texts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row for each shard of texts of one language."""
    ship_package(docs.sparkSession)

    def row(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        words, counts, transform = build_index(texts, lang)
        entries = pa.StructArray.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], ["word", "n"])
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.ListArray.from_arrays([0, len(words)], entries), pa.array([transform.tobytes()])],
            ["lang", "words", "transform"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for low, high, texts in text_slices(batch.column(1)):
                for name, t in zip(batch.column(0).slice(low, high - low).to_pylist(), texts):
                    held.setdefault(name, []).append(t)
                    sizes[name] = sizes.get(name, 0) + len(t)
                    if sizes[name] >= SHARD:
                        yield row(name, held.pop(name))
                        del sizes[name]
                pa.default_memory_pool().release_unused()
        for name, texts in held.items():
            yield row(name, texts)

    given = docs.select(F.coalesce(lang, F.lit("und")), F.coalesce(text, F.lit("")).cast("binary"))
    return given.mapInArrow(run, INDEX)


def extend_phrases(hashes: np.ndarray, transform: np.ndarray, frequent: Sequence[Sieve]) -> tuple[np.ndarray, ...]:
    """Phrases one word longer than the last of ``frequent``: hash of the first word and of the rest, and their count.

    ``frequent`` has a sieve for phrases of one word, of two, and so on.
    """
    base, size = np.uint64(BASE), len(transform)
    hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    known = frequent[0].passes(hashes)
    known[0] = False
    order = np.argsort(transform, kind="stable")
    back = np.empty(size, np.int64)  # row of the suffix that begins one word earlier
    back[order] = np.arange(size)
    head = transform[order]          # first word of each row's suffix
    group = np.where(known[head], head, -1)
    phrase, last = hashes, hashes    # by group
    for length in range(2, len(frequent) + 2):
        rows = np.flatnonzero((group >= 0) & known[transform])
        longer = np.full(size, -1)
        longer[back[rows]] = group[rows]
        at = np.flatnonzero(longer >= 0)
        rest, first = longer[at], head[at]
        new = np.flatnonzero((np.diff(rest, prepend=-1) != 0) | (np.diff(first, prepend=-1) != 0))
        counts = np.diff(new, append=len(at))
        rest, first = rest[new], hashes[first[new]]
        tail, last = phrase[rest], last[rest]
        phrase = first + base * tail
        front = phrase - last * np.uint64(pow(BASE, length - 1, 1 << 64))
        keep = frequent[length - 2].passes(front)
        if length <= len(frequent):
            keep &= frequent[length - 1].passes(phrase)
            group = np.full(size, -1)
            group[at] = np.repeat(np.where(keep, np.arange(len(new)), -1), counts)
    return first[keep], tail[keep], counts[keep]


def count_longer(index: DataFrame, frequent: Sequence[Sieve], least: int) -> DataFrame:
    """``first``, ``rest``, ``hash`` and ``n`` of the frequent phrases that are one word longer than those known."""
    names = ["first", "rest", "n"]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, transform in zip(*batch.columns):
                first, rest, n = extend_phrases(
                    hash_words(words.values, [lang.as_py()]),
                    np.frombuffer(transform.as_buffer(), number_type(len(words.values))).astype(np.int64), frequent)
                for k in range(0, len(n), 1 << 17):
                    part = slice(k, k + (1 << 17))
                    yield pa.RecordBatch.from_arrays([pa.array(first[part].view(np.int64)), pa.array(rest[part].view(np.int64)),
                                                      pa.array(n[part])], names)

    def add_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rest = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((first + np.uint64(BASE) * rest).view(np.int64))],
                                             [*names, "hash"])

    counts = index.select("lang", F.col("words.word").alias("words"), "transform").mapInArrow(extend, "first long, rest long, n long")
    return (counts.groupBy("first", "rest").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
            .mapInArrow(add_hash, "first long, rest long, n long, hash long"))


def count_words(index: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of every word."""
    return index.select("lang", F.inline("words")).groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _with_hash(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_words(batch.column(1), batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.view(np.int64))], ["lang", "word", "n", "hash"])

    return words.select("lang", "word", "n").mapInArrow(run, "lang string, word string, n long, hash long")


def count_phrases(index: DataFrame, words: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang``, ``words`` (array) and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times or more.

    ``words`` are the counts of all words.
    """
    known = saved(_with_hash(words.filter(F.col("n") >= least)), "words")
    single = known.select(F.col("hash").alias("first"), "lang", "word")
    levels = [known.select("lang", F.array("word").alias("words"), "n", "hash")]
    frequent = [sieve_of(known, "hash")]
    while len(levels) < longest:
        with rows_at_once(index.sparkSession, 1):
            found = saved(count_longer(index, frequent, least), "phrases")
        frequent.append(sieve_of(found, "hash"))
        rest = levels[-1].select(F.col("hash").alias("rest"), "words")
        levels.append(saved(found.join(single, "first").join(rest, "rest").select(
            "lang", F.concat(F.array("word"), "words").alias("words"), "n", "hash"), "phrases"))
    return reduce(DataFrame.union, levels).drop("hash")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together more often than apart.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r``
    occurrences, fit together worst; its score is 2000000 * a / (l + r), rounded down, for the first such cut.
    A phrase is left out if a longer one has ``COVERED`` percent of its occurrences.  Higher
    scores come first, then more occurrences, then the order of the phrases' bytes.
    """
    with rows_at_once(docs.sparkSession, 1000):
        index = saved(index_texts(docs, text, lang), "phrase-index")
    words = saved(count_words(index), "word-counts")
    phrases = saved(count_phrases(index, words, least=least).select(
        "lang", F.array_join("words", " ").alias("phrase"), "words", F.size("words").alias("length"), F.col("n").alias("a")), "phrases")

    def part(first: F.Column | int, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, length), " ")

    # A longer phrase occurs no more often than its part of one more word, so these are enough.
    longer = phrases.filter("length > 2").select("lang", "a", F.explode(F.array(
        part(1, F.col("length") - 1), part(2, F.col("length") - 1))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    alone = phrases.filter("length > 1").join(longer, ["lang", "phrase"], "left").filter(
        F.col("most").isNull() | (F.col("most").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * COVERED))
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n_part"))
    cuts = alone.select("lang", "phrase", "a", "words", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    parts = (cuts.join(counts.withColumnsRenamed({"part": "left", "n_part": "l"}), ["lang", "left"])
             .join(counts.withColumnsRenamed({"part": "right", "n_part": "r"}), ["lang", "right"]))
    score = F.expr("cast((cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r) as long)")
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = scored
    # Ranking each language in parts first leaves few rows for the task that ranks all of it.
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of each language of the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
