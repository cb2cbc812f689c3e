"""Personal data replaced by surrogates of the same type and format.

Found are e-mail addresses, secrets behind a name such as ``token =``, IPv4
addresses, phone numbers, long digit sequences (cards and
accounts), and names behind a title in English, German, French, Spanish or
Russian, with their later mentions in the same text.  Names that never follow a
title aren't found.  A surrogate keeps lengths, separators and letter case.  Letters are
replaced by letters of the same script (those of a script not listed here by Latin ones), vowels by
vowels; a given name by one of the same gender, as far as a title tells it
anywhere; a mail domain ends in the reserved ``example``; titles and country codes stay.

Each surrogate is drawn from a keyed digest, so an entity has the same one in
all documents.  Each word of a name is an entity of its own: all who are called Smith share a
surname, and a title changes nothing.  Surrogates that two entities share, or that are an entity
themselves, are drawn anew until all are distinct; if too few of that length are free, they grow.

Repeated rows, also with null keys, are all replaced alike.  Texts without personal data, null and empty ones included, stay as they are.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import saved
from areastat.session import table_path

# Titles by the gender they tell.
TITLES = {"m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
          "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
          "": ["Dr", "Prof"]}
# Given names by gender and script.
NAMES = {"m latin": ["Adam", "Bruno", "Carl", "Daniel", "Emil", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul", "Simon"],
         "f latin": ["Alice", "Clara", "Diana", "Elena", "Flora", "Helen", "Julia", "Laura", "Maria", "Nora", "Rosa", "Sofia"],
         "m cyrillic": ["Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"],
         "f cyrillic": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"]}
# Characters that replace each other.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуэюя",
             "бвгдзклмнпрстфхцчш", "АЕИОУЭЮЯ", "БВГДЗКЛМНПРСТФХЦЧШ", "áéíóúàèêëïôûäöüœæ", "çñßłśžšč",
             "ÁÉÍÓÚÀÈÊËÏÔÛÄÖÜŒÆ", "ÇÑŁŚŽŠČ", "йщъьыё", "ЙЩЪЬЫЁ", "αεηιουωάέήίόύώ", "βγδζθκλμνξπρσςτφχψ",
             "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
# The letters of other scripts follow each other: Armenian, Georgian, Hebrew, Arabic, Devanagari, Thai, kana, Hangul and Han.
ALPHABETS += ["".join(map(chr, range(first, last + 1))) for first, last in (
    (0x531, 0x556), (0x561, 0x586), (0x10D0, 0x10F0), (0x5D0, 0x5EA), (0x628, 0x63A), (0x641, 0x64A), (0x915, 0x939),
    (0xE01, 0xE2E), (0x304B, 0x3062), (0x30AB, 0x30C2), (0xAC00, 0xAC7F), (0x4E00, 0x4E7F))]
CAPITALS, LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"  # for letters of other scripts
PATIENCE = 8  # attempts at a surrogate of the same length, before it grows by a character

TITLE = "|".join(t for ts in TITLES.values() for t in ts)
SECRET = r"(?i:token|secret|password|passwd|api_?key)[\"']?"
PATTERNS = {
    "mail": r"[A-Za-z0-9_%+-][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": rf"(?<={SECRET} ?[=:] ?[\"'])[^\"'\s]{{8,}}|(?<={SECRET}=)[^\"'\s,;&]{{8,}}"
              rf"|(?<={SECRET} ?[=:] ?)(?=[^\"'\s]*[0-9])[^\"'\s,;&]{{8,}}",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}",
    # National numbers: area code, three and four digits; or a leading zero and nine digits or more, but no date.
    "national": r"(?<![\w.,+-])(?:\([0-9]{2,5}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-]|\.[0-9])"
                r"|(?<![\w.,+/-])(?![0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![./-]?[0-9]))(?=0(?:[ /.-]?[0-9]){8,12}(?![0-9]))"
                r"0[1-9][0-9]{0,4}(?:[ /.-][0-9]{2,8}){1,5}(?![\w-])",
    "number": r"(?<![0-9A-Za-z])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}(?![0-9A-Za-z])",
    "name": rf"\b(?:{TITLE})\.? (?!(?:{TITLE})\b)\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{Ll}}'-]++(?![\w.]*@))?",
}
ANY = "|".join(PATTERNS.values())
LIKELY = rf"[@+=:]|[0-9]{{4}}|[0-9][ /.-][0-9]|(?:{TITLE})\.? \p{{Lu}}"  # holds in every text with an entity


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _redrawn(source: str, seed: str, alphabets: list[str] = ALPHABETS) -> str:
    """SQL for ``source`` with each character replaced by one of its alphabet, by the digest of ``seed``.

    Separators stay, but a source of nothing else is replaced by letters.
    """
    digest = f"sha2({seed}, 512)"
    number = "cast(conv(substring(d, (i * 4) % 124 + 1, 4), 16, 10) as int) + i div 31"
    tests = [*((f"instr({_sql(a)}, c) > 0", a) for a in alphabets), (r"c rlike '\\p{Lu}'", CAPITALS),
             (rf"c rlike '[\\p{{L}}\\p{{M}}\\p{{N}}]' or not {source} rlike '[\\p{{L}}\\p{{N}}]'", LETTERS)]
    cases = " ".join(f"when {test} then substring({_sql(a)}, ({number}) % {len(a)} + 1, 1)" for test, a in tests)
    return (f"element_at(transform(array({digest}), d -> array_join(transform(split({source}, ''), (c, i) -> "
            f"case when c = '' then '' {cases} else c end), '')), 1)")


def _with_names(names: str = "names") -> F.Column:
    """The pattern of all entities of a text, with the ``names`` that it mentions again without a title."""
    return F.when(F.col(names) == "", F.lit(ANY)).otherwise(
        F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})")))


def find_entities(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``row``, ``found`` and ``names`` for texts that have any entity.

    ``found`` are the entities in the order of the text, ``names`` the given names and surnames
    found behind titles, joined by ``|``; they are entities wherever they stand in the text.
    """
    likely = docs.filter(F.col(text).rlike(LIKELY)).select(
        F.struct(F.col(key), F.xxhash64(text)).alias("row"), F.col(text).alias("text"),
        F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found")).filter(F.size("found") > 0)
    names = F.expr(f"""array_join(array_distinct(flatten(transform(filter(found, e -> e rlike {_sql('^' + PATTERNS['name'] + '$')}),
        e -> slice(split(e, ' '), 2, 2)))), '|')""")
    named = likely.withColumn("names", names)
    return named.select("row", F.when(F.col("names") == "", F.col("found")).otherwise(
        F.regexp_extract_all("text", _with_names(), F.lit(0))).alias("found"), "names")


def _gender(title: str) -> str:
    """SQL for the gender that a title tells, or an empty text."""
    cases = " ".join(f"when {title} rlike '^(?:{'|'.join(titles)})[.]?$' then '{gender}'" for gender, titles in TITLES.items() if gender)
    return f"case {cases} else '' end"


def _is_name(entity: str) -> str:
    return f"{entity} rlike {_sql('^' + PATTERNS['name'] + '$')}"


def name_words(found: str = "found") -> str:
    """SQL for the entities in ``found`` with role and gender; each word of a name behind a title is one."""
    words = "slice(split(e, ' '), 2, 2)"
    return f"""flatten(transform({found}, e -> if({_is_name('e')}, transform({words}, (w, i) -> struct(w as entity,
        if(i = 0 and size({words}) > 1, 'given', 'surname') as role, {_gender("split(e, ' ')[0]")} as gender)),
        array(struct(e as entity, '' as role, '' as gender)))))"""


def _kind() -> F.Column:
    e = F.col("entity")
    return (F.when(F.col("role") != "", F.col("role"))
            .when(e.rlike(rf"^(?:{PATTERNS['mail']})$"), "mail").when(e.rlike(rf"^(?:{PATTERNS['address']})$"), "address")
            .when(e.rlike(rf"^(?:{PATTERNS['phone']}|{PATTERNS['national']})$"), "phone")
            .when(e.rlike("^(?=.*[a-f])(?=.*[0-9])[0-9a-f]+$"), "hexadecimal").otherwise("characters"))


def draw_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``entities`` (entity, kind, gender, attempt) with the ``surrogate`` of that attempt."""
    seed = f"concat_ws('|', {_sql(secret)}, kind, attempt, %s)"
    longer = f"concat(%s, repeat(right(%s, 1), attempt div {PATIENCE}))"  # so that there is always a free one
    domain = "substring_index(entity, '@', -1)"
    octet = "cast(conv(substring(sha2(%s, 256), %d, 4), 16, 10) as int) %% %d"
    other = _redrawn(longer % ("entity", "entity"), seed % "entity")
    choice = "cast(conv(substring(sha2(%s, 256), 1, 6), 16, 10) as int)" % (seed % "entity")
    men = f"(gender = 'm' or gender = '' and {choice} div 64 % 2 = 0)"
    # The listed names are few, so later attempts add syllables to them.
    more = {"latin": _redrawn("repeat('ra', attempt)", seed % "entity"), "cyrillic": _redrawn("repeat('ра', attempt)", seed % "entity")}
    given = " ".join(f"when {'' if who[0] == 'm' else 'not '}{men} and entity rlike '^[\\\\p{{Is{who[2:].title()}}}]' then "
                     f"concat(array({', '.join(map(_sql, names))})[{choice} % {len(names)}], if(attempt = 0, '', {more[who[2:]]}))"
                     for who, names in NAMES.items())
    surrogate = f"""case kind
        when 'mail' then concat({_redrawn(longer % (("substring_index(entity, '@', 1)",) * 2), seed % 'lower(entity)')}, '@',
            {_redrawn(f"substring({domain}, 1, length({domain}) - length(substring_index({domain}, '.', -1)))",
                      seed % f'lower({domain})')}, 'example')
        when 'address' then concat_ws('.', 1 + {octet % (seed % 'entity', 1, 223)}, {octet % (seed % 'entity', 5, 256)},
            {octet % (seed % 'entity', 9, 256)}, {octet % (seed % 'entity', 13, 256)})
        when 'phone' then concat(regexp_extract(entity, '^(?:[+][0-9]{{1,3}}|0)', 0),
            {_redrawn(longer % (("regexp_replace(entity, '^(?:[+][0-9]{1,3}|0)', '')",) * 2), seed % "regexp_replace(entity, '[^0-9]', '')")})
        when 'given' then case {given} else {other} end
        when 'hexadecimal' then {_redrawn(longer % ('entity', 'entity'), seed % 'entity', ["0123456789abcdef"])}
        else {other} end"""
    return entities.withColumn("surrogate", F.expr(surrogate))


def distinct_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``entity`` and ``surrogate`` for each row of ``entities`` (entity, role, gender), no surrogate twice or an entity."""
    start = entities.withColumns({"kind": _kind(), "attempt": F.lit(0)})
    drawn = saved(draw_surrogates(start, secret), "surrogates")
    while True:
        # The least entity keeps a surrogate that several have drawn.
        owner = drawn.groupBy("surrogate").agg(F.min("entity").alias("owner"))
        real = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        marked = drawn.join(owner, "surrogate").join(real, "surrogate", "left").withColumn(
            "clash", (F.col("owner") != F.col("entity")) | F.col("real").isNotNull())
        clashes = saved(marked.filter("clash").select("entity"), "clashes")
        if not clashes.limit(1).count():
            return drawn.select("entity", "surrogate")
        again = drawn.join(clashes, "entity", "left_semi").withColumn("attempt", F.col("attempt") + 1).drop("surrogate")
        drawn = saved(drawn.join(clashes, "entity", "left_anti").unionByName(draw_surrogates(again, secret)), "surrogates")


def replace_entities(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``; the other columns stay.

    ``secret`` keys the surrogates; without it they don't lead back to the entities.
    """
    found = saved(find_entities(docs, key, text).dropDuplicates(["row"]), "entities")
    mentions = found.select("row", F.inline(F.expr(name_words())))
    # A word is a given name if it is one anywhere.
    role = F.when(F.bool_or(F.col("role") == "given"), "given").otherwise(F.max("role"))
    entities = mentions.groupBy("entity").agg(role.alias("role"), F.max("gender").alias("gender"))
    pairs = (mentions.select("row", "entity").distinct().join(distinct_surrogates(saved(entities, "entities"), secret), "entity")
             .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("__new")))
    replaced = f"""transform(found, e -> if({_is_name('e')}, concat_ws(' ', split(e, ' ')[0],
        array_join(transform(slice(split(e, ' '), 2, 2), w -> __new[w]), ' ')), __new[e]))"""
    changes = found.join(pairs, "row").select(F.col("row").alias("__row"), F.expr(replaced).alias("__new"), F.col("names").alias("__names"))
    between = F.split(F.col(text), _with_names("__names"), -1)
    rebuilt = F.concat(between[0], F.array_join(F.zip_with(
        "__new", F.slice(between, F.lit(2), F.size("__new")), lambda new, rest: F.concat(new, rest)), ""))
    joined = docs.join(changes, F.struct(F.col(key), F.xxhash64(text)) == F.col("__row"), "left")
    return joined.select(*(F.when(F.col("__new").isNull(), F.col(text)).otherwise(rebuilt).alias(c) if c == text
                           else F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"),
                         F.coalesce(F.size("__new"), F.lit(0)).alias("n_replaced"))


def protect_documents(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Every document with surrogates for the personal data in it.

    Without a ``secret`` a random one is used, and the surrogates differ from run to run.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return replace_entities(docs, secret or token_hex(16))
