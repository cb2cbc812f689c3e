"""Text operators against brute force, exact round trips and planted cases.

All texts here are made up for the tests, including names, numbers and insults.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastat.llm import (chat, decontamination, fingerprints, frames, language, line_templates, near_duplicates,
                          pieces, resampling, surrogates, toxicity)
from areastat.llm.words import Words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "word " * 30000


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


def table(spark, texts, **more):
    rows = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    return df.withColumns({k: F.lit(v) for k, v in more.items()})


ODD = [None, "", "...", "a", LONG, "same text here", "same text here", "퟿ é 梦\x00 \\ ' \" $"]


def test_words_match_the_plain_rule():
    texts = ["Ab c-D9é ÀB", None, "", "x" * 5, " one,two "]
    w = Words(texts)
    plain = [re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert [w.text(i, i + 1) for i in range(len(w.start))] == [x for p in plain for x in p]
    assert np.diff(w.bounds).tolist() == [len(p) for p in plain]


def test_components_of_random_edges(spark):
    r = random.Random(1)
    edges = [(r.randrange(60), r.randrange(60)) for _ in range(45)] + [(k, k + 1) for k in range(100, 130)]
    root = {x: x for e in edges for x in e}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {r.node: r.root for r in frames.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: find(x) for a, b in edges if a != b for x in (a, b)}


# --- toxicity

INSULTS = ["blorg", "snerk", "vilpo"]


def labelled(n: int, seed: int):
    r = random.Random(seed)
    out = []
    for i in range(n):
        text, bad = words(seed * 10000 + i, 60).split(), i % 4 == 0
        if bad:
            for k in (5, 25):
                text.insert(k, r.choice(INSULTS))
        out.append((" ".join(text), int(bad)))
    return out


def test_toxic_texts_are_found_in_unseen_rows():
    train, held = labelled(600, 1), labelled(200, 2)
    model = toxicity.train([t for t, _ in train], [y for _, y in train], ["en"] * len(train))
    out = model.score([t for t, _ in held])
    assert (out["predicted"] == [y for _, y in held]).mean() > 0.97
    assert ((out["score"] >= 0.5) == (out["predicted"] == 1)).all()


def test_toxicity_of_odd_rows(spark):
    model = toxicity.train([t for t, _ in labelled(200, 3)], [y for _, y in labelled(200, 3)], [None] * 200)
    rows = toxicity.score(table(spark, ODD, score="x"), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in rows)
    assert toxicity.score(table(spark, []), model).count() == 0
    one_kind = toxicity.train(["a", "b"], [0, 0], ["en", None]).score(["a", None])
    assert one_kind["predicted"].tolist() == [0, 0]


# --- language

def test_language_of_unseen_and_odd_rows(spark):
    alphabets = {"xx": "abcdei", "yy": "mnopui", "zz": "абвгд"}

    def text(lang, seed):
        r = random.Random(seed)
        return " ".join("".join(r.choice(alphabets[lang]) for _ in range(5)) for _ in range(30))

    train = spark.createDataFrame([(i, text(lang, i), lang) for i, lang in enumerate(list(alphabets) * 20)],
                                  "doc_id long, text string, lang string")
    profiles = language.fit(train)
    assert profiles.predict([text(k, 999) for k in alphabets])["lang_pred"] == list(alphabets)
    rows = {r.doc_id: r for r in language.identify(table(spark, ODD), profiles).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and rows[0].score == 0
    assert rows[5].lang_pred == rows[6].lang_pred != "und"
    assert language.fit(train.limit(0)).predict(["abc"])["lang_pred"] == ["und"]


# --- resampling

def test_kth_largest_is_exact(spark):
    values = [random.Random(2).choice([0.5, 1.5, None]) if k % 3 == 0 else float(k % 977) for k in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = sorted((v for v in values if v is not None), reverse=True)
    for k in (1, 2, 1000, len(known)):
        assert resampling.kth_largest(df, "v", k, few=50) == known[k - 1]
    assert resampling.kth_largest(df, "v", len(known) + 1) is None


def test_sample_prefers_texts_like_the_target(spark):
    texts = ["good words here " * 10] * 20 + ["bad noise there " * 10] * 20 + [None, ""]
    docs = table(spark, texts)
    drawn = resampling.draw(resampling.weigh(docs, resampling.fit(docs, texts[:5])), 20).collect()
    assert {r.doc_id for r in drawn if r.selected} == set(range(20))
    assert [r.log_weight for r in drawn if not r.text] == [None, None]


# --- fingerprints

def test_common_extension_and_likeness():
    a, b = "the cat sat on the mat", "a cat sat on the rug"
    x, y = (fingerprints.Prefixes(fingerprints.code_points(t)) for t in (a, b))
    for i in range(len(a)):
        for j in range(len(b)):
            assert fingerprints.common_extension(x, i, y, j) == len(os.path.commonprefix([a[i:], b[j:]]))
    long, other = words(1, 300), words(2, 300)
    own, edited, far, again = fingerprints.fingerprints([long, long[:1200] + other[:200], other, long])
    assert own == again and fingerprints.likeness(own, again) == 1
    assert fingerprints.likeness(own, edited) > 0.5 > 0.1 > fingerprints.likeness(own, far)


def test_fingerprints_of_odd_rows(spark):
    out = fingerprints.add_fingerprints(table(spark, ODD), {"text": "print"}, {"self": ("text", "text")})
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[0].print == rows[1].print != rows[2].print and rows[5].print == rows[6].print
    assert all(r.self == 1 for r in rows.values())


# --- chat

def test_hostile_turns_read_back():
    r = random.Random(4)
    marks = ["\\", "###", "### ", "</turn>", ": ", "\n", "#", "a", "</turn>\n### user: "]
    turns = [("".join(r.choices(marks, k=r.randint(0, 5))), "".join(r.choices(marks, k=r.randint(0, 9)))) for _ in range(3000)]
    text = "".join(chat.render(*t) for t in turns)
    assert [t[:2] for t in chat.parse(text)] == turns
    assert chat.render("user", "a \\ b") == "### user: a \\ b</turn>\n"


def test_conversations_with_nulls_and_repeats(spark):
    rows = [(1, 2, "assistant", "yes"), (1, 1, "user", None), (1, 2, "assistant", "yes"), (2, 0, None, "</turn>"),
            (None, 0, "assistant", LONG)]
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (3, 6)
    assert found[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nyes\nassistant\nyes\n").hexdigest()
    assert found[2].loss_sha256 == hashlib.sha256(b"").hexdigest() and found[None].loss_chars == len(LONG)


# --- pieces

def test_encoding_equals_the_library(spark):
    model = pieces.model_bytes()
    e = pieces.Encoder(model)
    r = random.Random(5)
    marks = list(" ab\n\t▁é梦\x00.<s>0x1　𝒳") + ["the", "ing", "  ", "word" * 12]
    texts = ["".join(r.choices(marks, k=r.randint(0, 40))) for _ in range(3000)] + [t for t in ODD if t is not None]
    assert [e.encode(t) for t in texts] == e.library.encode(texts)
    assert pieces.mismatches(table(spark, ODD), model).count() == 0
    first = pieces.round_trip(table(spark, ODD), model).filter("doc_id = 5").first()
    assert first.decoded_sha256 == hashlib.sha256(b"same text here").hexdigest()


def test_encoder_remembers_short_words_once(monkeypatch):
    e = pieces.Encoder(pieces.model_bytes())
    texts = ["same same, same. same! same?", "long" * 5000 + " " + "long" * 5000 + ","]
    assert [e.encode(t) for t in texts] == e.library.encode(texts)
    assert set(e.recent) == {"same"}

    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    text = " ".join(f"w{k}-x{k}, {chr(97 + k % 26)}{chr(97 + k // 26)}; same" for k in range(600))
    assert e.encode(text) == e.library.encode(text)
    assert len(e.recent) + len(e.older) <= 102


# --- decontamination

def test_contamination_equals_a_plain_search(spark):
    items = [words(k, n) for k, n in enumerate([40, 12, 10, 4, 1, 0])] + [None, words(0, 40)]
    docs = [items[0], "x " + items[1].upper() + " y", items[0][:60], words(3, 4) + " " + words(50, 30) + " " + words(3, 4),
            items[2] + " " + items[2], words(70, 200), *ODD]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(table(spark, docs), bench).collect()}
    for i, text in enumerate(docs):
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        hit, found = set(), set()
        for item, t in enumerate(items):
            parts = (t or "").split()
            size = min(10, len(parts))
            for k in range(len(parts) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == parts[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        assert got[i] == (len(own), len(hit), sorted(found)), i


# --- line templates

def test_recurring_lines_go_and_copies_stay(spark):
    passage = words(900, 60)
    varied = words(901, 20).split()
    texts = [f"{words(2 * k, 30)}\n{passage}\n{words(2 * k + 1, 30)}\n{' '.join(varied[:15] + [f'id{k}'] + varied[16:])}"
             for k in range(6)]
    copy = "\n".join(words(800 + k, 30) for k in range(4))
    out = {r.doc_id: r for r in line_templates.drop_recurring(table(spark, texts + [copy] * 20 + ODD, line="kept")).collect()}
    for k, t in enumerate(texts):
        assert out[k].text == "\n".join(t.split("\n")[0:3:2]) and out[k].line == "kept"
    assert all(out[6 + k].text == copy for k in range(20))
    assert [out[26 + k].text for k in range(len(ODD))] == ODD
    assert line_templates.drop_recurring(table(spark, [])).count() == 0


def test_near_copies_keep_their_lines(spark):
    lines, r = [words(910 + k, 20).split() for k in range(40)], random.Random(7)
    texts = ["\n".join(" ".join(f"new{r.random()}"[:9] if r.random() < 0.02 else w for w in line) for line in lines)
             for _ in range(60)]
    out = {x.doc_id: x.text for x in line_templates.drop_recurring(table(spark, texts)).collect()}
    assert [out[k] for k in range(60)] == texts


def test_a_passage_of_two_documents_goes(spark):
    passage = words(950, 25)
    texts = [f"{words(951 + k, 60)}\n{passage}\n{words(961 + k, 60)}" for k in range(2)]
    out = {x.doc_id: x.text for x in line_templates.drop_recurring(table(spark, texts)).collect()}
    assert [out[k] for k in range(2)] == [t.replace(f"{passage}\n", "") for t in texts]


def test_lines_without_spaces_go(spark):
    def letters(seed: int, n: int) -> str:
        return "".join(random.Random(seed).choices([chr(c) for c in range(0x4E00, 0x5E00)], k=n))

    passage, short = letters(1, 60), letters(2, 9)
    texts = [f"{letters(10 + k, 90)}\n{passage}\n{short}\n{letters(30 + k, 90)}" for k in range(12)]
    out = {x.doc_id: x.text for x in line_templates.drop_recurring(table(spark, texts)).collect()}
    assert [out[k] for k in range(12)] == ["\n".join(t.split("\n")[0:4:3]) for t in texts]


# --- near duplicates

def test_groups_and_links_equal_brute_force(spark):
    r, texts = random.Random(6), []
    for k in range(12):
        base = words(k, 120).split()
        for _ in range(r.randint(1, 9)):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0].upper() + "!", *ODD]
    got = {x.doc_id: (x.class_id, x.n_links) for x in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    flat, begin = near_duplicates.shingle_sets(texts)
    sets = [frozenset(flat[a:b].tolist()) for a, b in zip(begin, begin[1:])]
    group = list(range(len(texts)))
    links = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] |= {b} - {a}
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert got == {i: (group[i], len(links[i])) for i in range(len(texts))}


def test_large_groups_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SIGNATURES", 4)
    monkeypatch.setattr(near_duplicates, "SETS", 5)
    base = words(1, 200).split()
    texts = [" ".join([*base[:k * 5], "changed", *base[k * 5 + 1:]]) for k in range(30)]
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, 29)}


def test_null_and_repeated_ids_keep_one_row_a_group(spark, small_dir):
    a, b, c = (words(970 + k, 50) for k in range(3))
    rows = [(None, a), (None, b), (3, b), (7, c), (7, c), (7, a + " x"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], DOCS)
    out = near_duplicates.keep_first(spark, docs, small_dir).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in out) == sorted(
        (str(i), str(t)) for i, t in [(7, a + " x"), (3, b), (7, c), (None, None)])


# --- surrogates

def test_surrogates_keep_type_and_coreference(spark):
    texts = ["Mr. John Smith wrote to ann.lee12@mail.test.org, card 4444-3333-2222-1111, +49 (030) 123-4567.",
             "Mr. Smith has 10.20.30.40 and ANN.lee12@mail.test.org; token = \"0123456789abcdef0123\"", *ODD]
    out = {r.doc_id: r for r in surrogates.replace_entities(table(spark, texts, n_replaced=5), "k").collect()}
    a, b = out[0].text, out[1].text
    for old in ("Smith", "John", "ann", "lee12", "4444", "123-4567", "10.20.30.40", "0123456789abcdef0123"):
        assert old not in a + b
    assert re.fullmatch(r"Mr\. [A-Z]\w+ (\w+) wrote to [a-z.]+\d\d@[a-z.]+\.example, card \d{4}-\d{4}-\d{4}-\d{4}, "
                        r"\+49 \(\d{3}\) \d{3}-\d{4}\.", a)
    assert re.match(r"Mr\. \w+ (\w+)", a)[1] == re.match(r"Mr\. (\w+)", b)[1]
    mails = [re.search(r"\S+@\S+?\.example", t)[0] for t in (a, b)]
    assert mails[0] != mails[1] and mails[0].lower() == mails[1].lower()
    assert [out[2 + k].text for k in range(len(ODD))] == ODD and (out[0].n_replaced, out[2].n_replaced) == (4, 0)


def test_surrogates_are_distinct(spark):
    # Two-letter addresses leave few surrogates, so draws collide at first.
    texts = [f"{a}{b}@{c}.org" for a in "bcdfg" for b in "hjklm" for c in "npq"]
    out = [r.text for r in surrogates.replace_entities(table(spark, texts), "k").collect()]
    assert len(set(out)) == len(texts) and not set(out) & set(texts)


def test_later_mentions_national_phones_and_bare_secrets(spark):
    # Made-up people, numbers and secrets.
    text = ("Mr John Smith came. Smith said John left; Smithson stayed on 01.02.2020. Dr Brown: (212) 555-0123, 030 12345678. "
            'API_KEY="abcdef123456" token=abcdefghijk')
    out = surrogates.replace_entities(table(spark, [text]), "k").first().text
    m = re.fullmatch(r"Mr (\w+) (\w+) came\. (\w+) said (\w+) left; Smithson stayed on 01\.02\.2020\. Dr (\w+): "
                     r'\(\d{3}\) \d{3}-\d{4}, 0\d\d \d{8}\. API_KEY="\w{12}" token=\w{11}', out)
    assert m and m[1] == m[4] and m[2] == m[3]
    assert not re.search(r"John|Smith\b|Brown|555-0123|12345678|abcdef", out)


def test_every_entity_gets_another_surrogate(spark):
    # Made-up names and passwords; the short names are more than there are of their form.
    texts = ['password = "********"', "Mr Παπαδόπουλος", "Mr Öй", "Mr Աբգար", *(f"Mr {a}{b}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou")]
    out = [r.text for r in surrogates.replace_entities(table(spark, texts), "k").orderBy("doc_id").collect()]
    assert len(set(out)) == len(texts) and not set(out) & set(texts)
    assert re.fullmatch('password = "[a-z]{8}"', out[0]) and re.fullmatch("Mr [Ͱ-Ͽ]{12}", out[1])


# --- stages on documents with clashing columns

@pytest.mark.parametrize("stage", [toxicity.drop_toxic, line_templates.clean_lines, near_duplicates.keep_first,
                                   decontamination.drop_contaminated])
def test_stages_keep_columns_and_clean_rows(spark, small_dir, stage):
    docs = table(spark, [words(k, 50) for k in range(5)] + [None, ""], score=1, row="r", node=2, items="x", label="l")
    out = stage(spark, docs, small_dir)
    assert out.columns == docs.columns and out.count() == 7
    assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_toxicity_score_depends_on_its_own_text_only():
    rows = labelled(300, 5)
    model = toxicity.train([t for t, _ in rows], [y for _, y in rows], ["en"] * len(rows))
    texts = [t for t, _ in labelled(40, 6)] + ["one", "one two", "", None]
    alone = {t: model.score([t])["score"][0] for t in texts}
    for seed in range(5):
        order = random.Random(seed).sample(texts, len(texts))
        assert model.score(order)["score"].tolist() == [alone[t] for t in order]


def test_language_vectors_match_adding_letter_runs_one_by_one():
    vector, letters = language._vectors().astype(int), language._letters()

    def plain(text):
        line = [0]
        for c in text or "":
            if letters[ord(c)] or line[-1]:
                line.append(letters[ord(c)])
        line += [0] if line[-1] else []
        return sum((np.roll(vector[a], 2) * np.roll(vector[b], 1) * vector[c] for a, b, c in zip(line, line[1:], line[2:]) if b),
                   np.zeros(language.DIMENSIONS))

    texts = ["a", "我", "ab, c", None, "12", "  Hello wörld ", *(words(k, 5) for k in range(language.TEXTS))]
    assert (language.text_vectors(texts) == np.array([plain(t) for t in texts])).all()
    profiles = language.Profiles(["xx"], language.text_vectors(["a b c"]) / 50)
    assert profiles.predict(["a", "12"])["lang_pred"] == ["xx", "und"]


def test_name_words_have_one_surrogate_each(spark):
    # Made-up people: twenty Smiths, one of them under two titles, and names in two other scripts.
    given = ["John", "Bob", "Carl", "Dan", "Ed", "Fred", "Greg", "Hal", "Ian", "Jim", "Ken", "Lou", "Max", "Ned", "Otto", "Pete", "Ray", "Sam", "Tom"]
    texts = [*(f"Mr {g} Smith" for g in given), "Mr Smith", "Dr John Smith", "Mrs Άννα Παππά", "Herr Արամ Սարգսյան"]
    out = [r.text for r in surrogates.replace_entities(table(spark, texts), "k").orderBy("doc_id").collect()]
    assert len({t.split()[-1] for t in out[:21]}) == 1 and "Smith" not in out[0]
    assert len({t.split()[1] for t in out[:19]}) == 19
    assert out[20].split()[1:] == out[0].split()[1:]
    assert re.fullmatch("Mrs [Ͱ-Ͽ]+ [Ͱ-Ͽ]+", out[21]) and re.fullmatch("Herr [԰-֏]+ [԰-֏]+", out[22])


def test_repeated_rows_with_personal_data(spark):
    # A made-up address, in equal rows with and without a key.
    rows = [(k, "write to ann.lee@post.org", "en", "made", 1) for k in (1, 1, None, None)]
    out = surrogates.replace_entities(spark.createDataFrame(rows, DOCS), "k").collect()
    assert len(out) == 4 and len({r.text for r in out}) == 1 and "ann" not in out[0].text
