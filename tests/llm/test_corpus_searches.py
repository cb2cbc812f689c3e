"""Repeated passages, ranked search and collocations against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastat.llm import phrases, repeats, search
from areastat.llm.frames import sieve_of, sift

DOCS = "doc_id long, text string, lang string, digest string, score int"


def words(seed: int, n: int, letters: str = "abcdefghij") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


def table(spark, texts, langs=None, ids=None):
    """Documents with columns whose names the operators use too."""
    rows = [(i if ids is None else ids[i], t, langs[i] if langs else "en", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_sieve_lets_all_members_pass(spark):
    members = spark.range(5000).select(F.xxhash64("id").alias("hash"))
    sieve = sieve_of(members, "hash")
    assert sift(members, "hash", sieve).count() == 5000
    others = spark.range(10 ** 6, 10 ** 6 + 5000).select(F.xxhash64("id").alias("hash"))
    assert sift(others, "hash", sieve).count() < 1000
    empty = sieve_of(members.limit(0), "hash")
    assert sift(members, "hash", empty).count() == 0


# --- repeated passages

def repeated_bytes(texts):
    """Removed spans and kept bytes of each text, string by string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + repeats.LENGTH] for d in data for i in range(len(d) - repeats.LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, np.int8)
        for i in range(len(d) - repeats.LENGTH + 1):
            if seen[d[i:i + repeats.LENGTH]] > 1:
                gone[i + 1:i + 1 + repeats.LENGTH] = 1
        edges = np.flatnonzero(np.diff(gone))
        out.append(([(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])],
                    bytes(np.frombuffer(d, np.uint8)[gone[1:-1] == 0])))
    return out


def test_repeated_passages_match_brute_force(spark):
    shared, other = words(1, 120), words(2, 90)
    near = words(3, 300).split()
    copies = []
    for k in range(12):  # near copies with an edit at another place each
        copy = list(near)
        copy[25 * k % 300] = f"edit{k}"
        copies.append(" ".join(copy))
    texts = [None, "", "a", "x" * 900, "ab" * 350, "ab" * 199 + "abc", words(4, 80) + shared + words(5, 30),
             shared + words(6, 50), words(7, 10) + other[:401] + words(8, 10) + other[1:400], other[:400], "é梦" * 150 + words(9, 20),
             words(10, 5) + "é梦" * 150, words(11, 200), words(11, 200), *copies]
    docs = table(spark, texts)
    found = {bytes(r["digest"]): ([(s["begin"], s["end"]) for s in r["removed"]], bytes(r["kept"]))
             for r in repeats.repeated_passages(docs, batches=3).collect()}
    digests = [r[0] for r in docs.select(F.unhex(F.md5(F.coalesce("text", F.lit(""))))).collect()]
    for digest, (spans, kept), text in zip(digests, repeated_bytes(texts), texts):
        assert found.get(bytes(digest), ([], (text or "").encode())) == (spans, kept)


def test_long_texts_are_sampled_in_strips(monkeypatch):
    text = (words(12, 400) + words(13, 200) + words(12, 400)).encode()
    whole = {(p, k, w) for _, ps, ks, ws in repeats.sample_suffixes([text]) for p, k, w in zip(*map(np.ndarray.tolist, (ps, ks, ws)))}
    monkeypatch.setattr(repeats, "SLICE", 700)
    strips = {(p, k, w) for _, ps, ks, ws in repeats.sample_suffixes([text]) for p, k, w in zip(*map(np.ndarray.tolist, (ps, ks, ws)))}
    assert whole == strips and whole


def test_levels_merge_like_a_binary_counter(spark):
    index = repeats.SuffixIndex()
    sizes = []
    for batch in range(5):
        index.add(spark.createDataFrame([(k,) for k in (batch, 100, 200 + batch // 4)], "key long"))
        sizes.append([level.batches for level in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert sorted(r[0] for r in index.repeated().collect()) == [100, 200]


def test_texts_without_repeats_stay(spark):
    docs = table(spark, [None, "", "short", words(20, 100), words(21, 150), words(21, 150)[5:]])
    rows = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert rows[0].text is None and [r.text for r in rows[1:4]] == ["", "short", words(20, 100)]
    assert rows[4].text == words(21, 150)[:5] and rows[5].text == "" and rows[0].digest == "x"
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


# --- ranked search

def ranked(docs, items, top=20):
    """All scores of all documents, sorted."""
    terms = [(i, Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", lower(t)))) for i, t in docs]
    terms = [(i, c, sum(c.values())) for i, c in terms if c]
    total = sum(n for _, _, n in terms)
    df = Counter(t for _, c, _ in terms for t in c)
    out = []
    for item, text in items:
        query = Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", lower(text)))
        scores = []
        for i, c, n in terms:
            m = 75 + 25 * n * len(terms) // total
            s = sum(k * math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                    for t, k in query.items() if t in c)
            if s > 0:
                scores.append((-s, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard, queries", [(1 << 24, 1000), (3000, 4)])
def test_search_matches_scoring_every_document(spark, monkeypatch, shard, queries):
    monkeypatch.setattr(search, "SHARD", shard)
    monkeypatch.setattr(search, "QUERIES", queries)
    r = random.Random(4)
    vocabulary = words(30, 150).split() + ["Été", "梦", "x1"]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(1, 60))) for _ in range(150)]
    texts += [texts[0]] * 30 + [None, "", "...", "梦 " * 3000]
    ids = [*range(len(texts) - 2), None, 7]  # a null and a repeated id
    items = [(k, " ".join(r.choices(vocabulary, k=8))) for k in range(9)] + [(9, None), (10, "unheard of"), (11, texts[0]), (11, texts[0])]
    found = search.search(table(spark, texts, ids=ids), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == ranked(list(zip(ids, texts)), items)


def test_search_of_empty_tables(spark):
    docs, items = table(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


# --- collocations

def best_phrases(rows, least, top):
    """Counts of all phrases, and every longer one looked at."""
    counts, sizes, out = {}, Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            w = re.findall("[^ \t]+", piece)
            sizes[lang] += len(w)
            counts.setdefault(lang, Counter()).update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    for lang, c in counts.items():
        known = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {q[i:i + n] for q, f in known.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                   if 100 * f >= 80 * known[q[i:i + n]]}
        scored = []
        for p in known.keys() - covered:
            score, k = min((2000000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [1 << 20, 500])
def test_collocations_match_counting_every_phrase(spark, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD", shard)
    r = random.Random(5)
    vocabulary = words(40, 12).split() + ["New", "York", "(é)", "a\x00b"]
    texts = ["".join(r.choice(vocabulary) + r.choice([" ", " ", "\t", " ", ", ", "\n"]) for _ in range(r.randint(1, 80))) for _ in range(60)]
    texts += ["new york city hall " * 20, "one two three four five. " * 9, None, "", " .,", "z" * 5000]
    langs = [("en", "de", None)[k % 3] for k in range(len(texts))]
    found = phrases.collocations(table(spark, texts, langs), least=5, top=25)
    assert sorted(map(tuple, found.collect())) == best_phrases(list(zip(langs, texts)), 5, 25)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(table(spark, ["a"]).limit(0)).count() == 0
