"""Toxic text detection with a small convolutional classifier.

Words are hashed into a table of embeddings; each word adds the embedding of
its first letters, so unseen forms of a known stem are recognised.  Filters
over one, two and three words slide over the whole text, the largest answer
of each filter is kept, and a logistic layer weighs them.  Training is plain
numpy on a bounded sample of labelled rows.

The threshold is calibrated for each language on rows the filters weren't
trained on, and built into the score: 0.5 is the threshold whatever the
language.  Which language's threshold holds is decided from the words of the
text, never from a column.  Null and empty texts get the score of a text
without any signal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import labelled_texts, map_texts
from areastat.llm.words import Words, slices
from areastat.session import table_path

BUCKETS = 1 << 15
STEM_BYTES = 5
SIZE = 16          # numbers in an embedding
WIDTHS = (1, 2, 3)
FILTERS = 4        # of each width
TRAINING_ROWS = 10000
EPOCHS = 3
BATCH = 64
PADS = max(WIDTHS)
EMPTY = 2 * BUCKETS  # row of the padding behind each text


def features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word and of its stem, padded behind each text, and where each text begins."""
    w = Words(texts)
    stem = w.spans(w.start, np.minimum(w.end, w.start + STEM_BYTES))
    ids = np.full((len(w.start) + PADS * len(texts), 2), EMPTY, np.int64)
    at = np.arange(len(w.start)) + PADS * w.doc
    ids[at, 0] = w.hashes >> np.uint64(49)
    ids[at, 1] = (stem >> np.uint64(49)) + np.uint64(BUCKETS)
    return ids, w.bounds[:-1] + PADS * np.arange(len(texts))


@dataclass
class Classifier:
    """``table`` holds each embedding's answer to every filter and place, so scoring only looks up and adds."""

    table: np.ndarray
    bias: np.ndarray
    weight: np.ndarray
    base: float
    words: np.ndarray      # log share of each word bucket by language
    threshold: np.ndarray  # by language

    def logits(self, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
        answers = self.table[ids[:, 0]] + self.table[ids[:, 1]]
        ends = np.append(begin[1:], len(ids))
        pooled, column = [], 0
        for width in WIDTHS:
            total = answers[:, column:column + FILTERS].copy()
            for j in range(1, width):
                column += FILTERS
                total[:-j] += answers[j:, column:column + FILTERS]
            column += FILTERS
            # The last starts of each text reach into the text behind it.
            total[ends[:, None] - np.arange(1, width)] = -np.inf
            pooled.append(np.maximum.reduceat(total, begin, axis=0))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        return (hidden * self.weight).sum(axis=1) + self.base  # row by row, so that other texts don't change the rounding

    def language(self, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.words[ids[:, 0]], begin, axis=0).argmax(axis=1)

    def score(self, texts: Sequence[str | None]) -> dict[str, np.ndarray]:
        ids, begin = features(texts)
        margin = self.logits(ids, begin) - self.threshold[self.language(ids, begin)]
        score = 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}


def _evidence(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of toxic to clean texts that hold each table row."""
    held = np.zeros((2, EMPTY + 1))
    for ids, t in zip(docs, toxic):
        held[int(t), np.unique(ids)] += 1
    ratio = max(1, (toxic == 0).sum()) / max(1, (toxic == 1).sum())
    out = np.log((held[1] + 3) / (held[0] / ratio + 3))
    out[EMPTY] = 0
    return out


def _train(docs: list[np.ndarray], toxic: np.ndarray, seed: int = 3) -> tuple:
    """Embeddings, filters and output layer by stochastic gradient steps with AdaGrad."""
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.05, (EMPTY + 1, SIZE)).astype(np.float32)
    embed[:, 0] = _evidence(docs, toxic) / 2  # a word and its stem add up
    embed[EMPTY] = 0
    filters = [rng.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for f in filters:
        f[:, 0] += 1 / len(f)
    count = FILTERS * len(WIDTHS)
    params = {"bias": np.zeros(count, np.float32), "weight": np.full(count, 2 / count, np.float32),
              "base": np.full(1, -3, np.float32)} | {f"filter{k}": f for k, f in enumerate(filters)}
    seen = {k: np.full_like(v, 0.1) for k, v in params.items()}
    seen_embed = np.full(EMPTY + 1, 0.1, np.float32)
    importance = np.where(toxic == 1, (toxic == 0).sum() / max(1, (toxic == 1).sum()), 1.0) ** 0.5
    for _ in range(EPOCHS):
        order = rng.permutation(len(docs))
        for low in range(0, len(order), BATCH):
            chosen = order[low:low + BATCH]
            ids = np.concatenate([docs[i] for i in chosen])
            begin = np.cumsum([0, *(len(docs[i]) for i in chosen[:-1])])
            x = embed[ids[:, 0]] + embed[ids[:, 1]]
            ends = np.append(begin[1:], len(ids))
            pooled, places = [], []
            for f in filters:
                total = x @ f[0]
                for j in range(1, len(f)):
                    total[:-j] += x[j:] @ f[j]
                place = np.stack([b + total[b:e - len(f) + 1].argmax(axis=0) for b, e in zip(begin, ends)])
                places.append(place)
                pooled.append(np.take_along_axis(total, place, axis=0))
            hidden = np.maximum(np.concatenate(pooled, axis=1) + params["bias"], 0)
            logit = hidden @ params["weight"] + params["base"]
            error = ((1 / (1 + np.exp(-logit)) - toxic[chosen]) * importance[chosen] / len(chosen)).astype(np.float32)
            back = error[:, None] * params["weight"] * (hidden > 0)
            steps = {"weight": hidden.T @ error, "base": error.sum(keepdims=True), "bias": back.sum(axis=0)}
            touched, change = [], []
            for k, (f, place) in enumerate(zip(filters, places)):
                step, own = np.zeros_like(f), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(f)):
                    at = place + j
                    step[j] = np.einsum("dfs,df->sf", x[at], own)
                    gradient = (own[:, :, None] * f[j].T[None]).reshape(-1, SIZE)
                    for side in (0, 1):
                        touched.append(ids[at, side].ravel())
                        change.append(gradient)
                steps[f"filter{k}"] = step
            for name, step in steps.items():
                seen[name] += step ** 2
                params[name] -= 0.05 * step / np.sqrt(seen[name])
            rows, where = np.unique(np.concatenate(touched), return_inverse=True)
            step = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(step, where, np.concatenate(change))
            seen_embed[rows] += (step ** 2).mean(axis=1)
            embed[rows] -= 0.05 * step / np.sqrt(seen_embed[rows])[:, None]
            embed[EMPTY] = 0
    table = np.concatenate([embed @ f[j] for f in filters for j in range(len(f))], axis=1)
    return table, params["bias"], params["weight"], float(params["base"][0])


def best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut, midway between two values, with the best F1 on the given rows; the widest gap of equal ones."""
    if not toxic.any() or toxic.all():
        return float(logits.max() + 1 if len(logits) and not toxic.any() else logits.min() - 1 if len(logits) else 0)
    order = np.argsort(logits)
    values, hits = logits[order], toxic[order]
    above = hits[::-1].cumsum()[::-1]
    f1 = 2 * above / (np.arange(len(hits), 0, -1) + hits.sum())
    gap = np.diff(values, prepend=values[0] - 1)
    f1[gap <= 0] = 0
    best = np.flatnonzero(f1 >= f1.max() - 1e-9)
    k = best[gap[best].argmax()]
    return float(values[k] - gap[k] / 2)


def train(texts: Sequence[str | None], toxic: Sequence[int], langs: Sequence[str | None]) -> Classifier:
    """Fit on labelled texts; a fifth of them is set aside for the thresholds.

    A language with fewer than 10 toxic or clean rows set aside takes the threshold
    of all rows.  With labels of one kind only, that kind is always predicted.
    """
    toxic = np.asarray(toxic, np.int64)
    docs = []
    for low, high in slices(texts):
        ids, begin = features(texts[low:high])
        docs += np.split(ids, begin[1:])
    names = sorted({x for x in langs if x is not None}) or [""]
    counts = np.full((EMPTY + 1, len(names)), 0.1)
    for ids, lang in zip(docs, langs):
        if lang is not None:
            counts[:, names.index(lang)] += np.bincount(ids[:, 0], minlength=EMPTY + 1) > 0
    counts[EMPTY] = 1
    words = np.log(counts / counts[:EMPTY].sum(axis=0)).astype(np.float32)
    words[EMPTY] = 0
    if len(set(toxic.tolist())) < 2:
        answer = 5.0 if toxic.any() else -5.0
        columns = FILTERS * sum(WIDTHS)
        return Classifier(np.zeros((EMPTY + 1, columns), np.float32), np.zeros(FILTERS * len(WIDTHS)),
                          np.zeros(FILTERS * len(WIDTHS)), answer, words, np.zeros(len(names)))
    aside = np.arange(len(docs)) % 5 == 4
    if len(set(toxic[aside].tolist())) < 2:
        aside[:] = True
    learn = np.flatnonzero(~aside) if not aside.all() else np.arange(len(docs))
    model = Classifier(*_train([docs[i] for i in learn], toxic[learn]), words, np.zeros(len(names)))
    held = np.flatnonzero(aside)
    logits, guess = np.empty(len(held)), np.empty(len(held), np.int64)
    for k, i in enumerate(held):
        logits[k] = model.logits(docs[i], np.zeros(1, np.int64))[0]
        guess[k] = model.language(docs[i], np.zeros(1, np.int64))[0]
    overall = best_threshold(logits, toxic[held])
    for k in range(len(names)):
        own = guess == k
        enough = min(toxic[held][own].sum(), (1 - toxic[held][own]).sum()) >= 10
        model.threshold[k] = best_threshold(logits[own], toxic[held][own]) if enough else overall
    return model


def fit(rows: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        toxic: str = "toxic", max_rows: int = TRAINING_ROWS) -> Classifier:
    """Train on the texts of about ``max_rows`` labelled rows at most."""
    sample = labelled_texts(rows, labels, toxic, max_rows, key, text, [lang])
    return train(sample[text].tolist(), sample[toxic].tolist(),
                 [x if isinstance(x, str) else None for x in sample[lang]])


def score(df: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1, toxic from 0.5) and ``predicted`` (1 for toxic)."""
    return map_texts(df, model.score, "score double, predicted int", text)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def classifier_of(spark: SparkSession, data_dir: str, docs: DataFrame) -> Classifier:
    """Classifier for ``docs`` from the labels of the data folder outside the held-out fifth."""
    return fit(docs, spark.read.parquet(table_path(data_dir, "labels")).filter(~_held_out()))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = classifier_of(spark, data_dir, docs)
    return score(docs.select("doc_id", _held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't toxic, with their columns as they were."""
    model = classifier_of(spark, data_dir, docs)
    verdict = "toxic"
    while verdict in docs.columns:
        verdict += "_"
    marked = map_texts(docs, lambda texts: {verdict: model.score(texts)["predicted"]}, f"{verdict} int")
    return marked.filter(F.col(verdict) == 0).drop(verdict)
