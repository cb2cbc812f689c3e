"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter run is the
product of its letters' vectors, each rotated by its place, and a text is the
sum of its runs.  The same sum over the texts of one language is that
language's prototype; a text belongs to the prototype of the largest cosine.

Null texts and texts without a letter are ``und`` with score 0.  Ties go to
the language whose name sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import hash_sample, map_texts
from areastat.llm.words import slices
from areastat.session import table_path

DIMENSIONS = 1024
LETTERS = 1021  # code points share a vector when they are equal modulo this prime
TRAINING_ROWS = 4000
TEXTS, RUNS = 128, 4096  # multiplied at a time


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point the number of its lower-case letter, 0 for anything that is no letter."""
    out = np.zeros(0x110000, np.int64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = (ord(low) if len(low) == 1 else i) % LETTERS + 1
    return out


@lru_cache(maxsize=1)
def _vectors() -> np.ndarray:
    """One random vector per letter; number 0, any gap around words, has one too."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS + 1, DIMENSIONS))


def _runs(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and number of every three-letter run around a letter, with a gap on both sides of each text."""
    gap = np.zeros(1, np.uint32)
    points = [np.concatenate([gap, np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32), gap]) for t in texts]
    doc = np.repeat(np.arange(len(points)), [len(p) for p in points])
    letter = _letters()[np.concatenate(points)]
    # One gap between words.
    keep = (letter > 0) | (np.roll(letter, 1) > 0) | (np.diff(doc, prepend=-1) != 0)
    letter, doc = letter[keep], doc[keep]
    inside = (doc[:-2] == doc[2:]) & (letter[1:-1] > 0)
    base = LETTERS + 1
    return doc[:-2][inside], ((letter[:-2] * base + letter[1:-1]) * base + letter[2:])[inside]


def text_vectors(texts: Sequence[str | None]) -> np.ndarray:
    """The bundled vector of each text; all zeros for a text without letters.

    Texts and runs are multiplied in blocks, so memory grows with neither.
    """
    out, vector, base = np.zeros((len(texts), DIMENSIONS), np.float32), _vectors(), LETTERS + 1
    for low in range(0, len(texts), TEXTS):
        doc, run = _runs(texts[low:low + TEXTS])
        runs, place = np.unique(run, return_inverse=True)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(0, len(runs) + RUNS, RUNS))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            part, rows = runs[k * RUNS:(k + 1) * RUNS], order[a:b]
            counts = np.bincount(doc[rows] * len(part) + place[rows] - k * RUNS, minlength=TEXTS * len(part))
            bound = (np.roll(vector, 2, axis=1)[part // base ** 2] * np.roll(vector, 1, axis=1)[part // base % base]
                     * vector[part % base])
            sums = counts.reshape(TEXTS, len(part)).astype(np.float32) @ bound.astype(np.float32)
            out[low:low + TEXTS] += sums[:len(texts) - low]
    return out


@dataclass
class Profiles:
    languages: list[str]
    prototypes: np.ndarray  # one unit vector per language

    def predict(self, texts: Sequence[str | None]) -> dict[str, list]:
        vectors = text_vectors(texts)
        length = np.linalg.norm(vectors, axis=1)
        if not self.languages:
            return {"lang_pred": ["und"] * len(texts), "score": np.zeros(len(texts))}
        cosine = (vectors @ self.prototypes.T) / np.maximum(length, 1)[:, None]
        best = cosine.argmax(axis=1)
        return {"lang_pred": [self.languages[k] if n else "und" for k, n in zip(best, length)],
                "score": np.where(length > 0, np.clip(cosine.max(axis=1), 0, 1), 0).astype(np.float64)}


def fit(rows: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        max_rows: int = TRAINING_ROWS) -> Profiles:
    """Prototypes of the languages in ``rows``, from about ``max_rows`` of them at most.

    Rows with a null text or language teach nothing.  Each text counts alike,
    whatever its length.
    """
    known = rows.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(key, text, lang)
    sample = hash_sample(known, key, max_rows).toPandas().sort_values(key)
    names = sorted(sample[lang].unique())
    sums = np.zeros((len(names), DIMENSIONS))
    texts, place = sample[text].tolist(), np.searchsorted(names, sample[lang]) if names else []
    for low, high in slices(texts):
        vectors = text_vectors(texts[low:high])
        np.add.at(sums, place[low:high], vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None])
    return Profiles(names, (sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]).astype(np.float32))


def identify(df: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``df`` with the columns ``lang_pred`` and ``score`` (cosine with the winning prototype)."""
    return map_texts(df, profiles.predict, "lang_pred string, score double", text)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out third."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    profiles = fit(docs.filter("not held_out"))
    return identify(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")
