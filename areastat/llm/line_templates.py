"""Removal of lines that recur across documents, by log templates.

A line is parsed by a tree of fixed depth: its number of tokens, then its
first ``LEADING`` tokens.  In scripts without spaces, such as Chinese, Japanese
and Thai, two characters are a token.  Tokens with a digit are variable fields.  Below the
path, a template fixes one half of the line and lets the other vary, so lines
that differ in one field, whatever it holds, meet in one template.  Lines of
fewer than ``SHORT`` tokens are one template each as a whole; lines whose halves
are that short have one as a whole, too.

A template recurs if it stands in enough different documents.  Copies and near
copies count as one document and are left whole: documents that share half of
their word triples or more are one copy group, found by sketches of the triples.
So pages that differ in a small part of their text only are copies, too.  All
lines of recurring templates are dropped.  Short lines meet by chance, so they
need more documents, and lines of fewer than ``LEAST`` tokens always stay.

Null texts stay null, and a text without a recurring line stays as it is.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import components, saved
from areastat.session import table_path

LEADING = 2
SHORT = 12
LEAST = 3
DOCUMENTS = 2          # that a template with SHORT fixed tokens or more needs
HALF_DOCUMENTS = 3     # that one with fewer, the half of a line, needs
SHORT_DOCUMENTS = 12   # that a line of fewer tokens needs
SKETCH = 64            # least hashes of a document's word triples that are compared
KEYS = 8               # of these, one of which two copies must share to be compared
COPY = 0.5             # part of the triples that copies share
# Letters of scripts without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
SPACELESS = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def spaced(text: Column) -> Column:
    """``text`` with a space after every two letters of a script without spaces."""
    return F.when(F.octet_length(text) > F.char_length(text),
                  F.regexp_replace(text, f"({SPACELESS}{{2}})(?! |$)", "$1 ")).otherwise(text)


def copy_groups(rows: DataFrame) -> DataFrame:
    """``node`` (hash of ``row``) and ``root``, the same for all copies, for rows of ``rows`` (row, text) that have copies."""
    triples = "transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
    sketch = F.expr(f"""transform(array(split(translate(text, '\\n\\t', '  '), ' ')), words ->
        slice(sort_array(array_distinct({triples})), 1, {SKETCH}))[0]""")
    texts = rows.filter("trim(text) <> ''").select("row", spaced(F.col("text")).alias("text"))
    sketches = saved(texts.select(F.xxhash64("row").alias("node"), sketch.alias("sketch"))
                     .dropDuplicates(["node"]), "sketches")
    # Whoever shares a key is compared with the least document that has it, so a group of any size takes one pair a member.
    keys = sketches.select("node", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    first = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    pairs = saved(keys.join(first, "key").filter("node <> least").select("node", "least").distinct(), "pairs")
    both = saved(pairs.join(sketches, "node"), "pairs").join(
        sketches.select(F.col("node").alias("least"), F.col("sketch").alias("other")), "least")
    union = f"slice(sort_array(array_union(sketch, other)), 1, {SKETCH})"
    alike = F.expr(f"""transform(array({union}), u ->
        size(array_intersect(u, array_intersect(sketch, other))) >= {COPY} * size(u))[0]""")
    return components(saved(both.filter(alike).select(F.col("node").alias("a"), F.col("least").alias("b")), "copies"))


def parse_lines(rows: DataFrame) -> DataFrame:
    """One row for each template of each line of ``rows`` (row, text).

    It has the line's number and how many documents the template ``needs`` to recur.
    """
    lines = rows.select("row", F.posexplode(F.split("text", "\n")).alias("line", "said"))
    masked = lines.select("row", "line", spaced(F.col("said")).alias("said")).select("row", "line", F.expr(
        "if(said rlike '[0-9]', regexp_replace(trim(said), '[^ ]*[0-9][^ ]*', '<*>'), trim(said))").alias("said"))
    counted = masked.withColumn("n", F.expr("length(said) - length(replace(said, ' ', '')) + 1"))
    path = f"n, substring_index(said, ' ', {LEADING})"
    halves = [f"xxhash64({path}, 'front', substring_index(said, ' ', n div 2))",
              f"xxhash64({path}, 'back', substring_index(said, ' ', n div 2 - n))"]
    templates = F.expr(f"""
        case when n < {LEAST} then array()
             when n < {SHORT} then array(xxhash64(n, said))
             when n < {2 * SHORT} then array({', '.join(halves)}, xxhash64(n, said))
             else array({', '.join(halves)}) end""")
    needs = F.expr(f"""
        case when n < {SHORT} then {SHORT_DOCUMENTS}
             when n < {2 * SHORT} and place < 2 then {HALF_DOCUMENTS} else {DOCUMENTS} end""")
    return (counted.select("row", "line", "n", F.posexplode(templates).alias("place", "template"))
            .select("row", "line", needs.alias("needs"), "template"))


def drop_recurring(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines of recurring templates; the other columns stay."""
    row = F.struct(F.col(key), F.xxhash64(text))
    rows = docs.select(row.alias("row"), F.col(text).alias("text"))
    parsed = saved(parse_lines(rows), "lines")
    node = F.xxhash64("row")
    met = parsed.groupBy("template").agg(F.min(node).alias("least"), F.max(node).alias("most")).filter("least < most")
    shared = saved(parsed.join(met.select("template"), "template").withColumn("node", node), "shared")
    grouped = saved(shared.select("template", "needs", "node").join(copy_groups(rows), "node", "left").select(
        "template", "needs", F.coalesce("root", "node").alias("document")), "documents")
    recurring = (grouped.groupBy("template", "needs").agg(F.countDistinct("document").alias("documents"))
                 .filter("documents >= needs"))
    dropped = (shared.join(recurring.select("template"), "template")
               .groupBy(F.col("row").alias("__row")).agg(F.collect_set("line").alias("__dropped")))
    kept = F.expr(f"array_join(filter(split(`{text}`, '\\n'), (l, i) -> not array_contains(__dropped, i)), '\\n')")
    joined = docs.join(dropped, row == F.col("__row"), "left")
    return joined.select(*(F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(kept).alias(c) if c == text
                           else F.col(f"`{c}`") for c in docs.columns))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and its number of characters before and after."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", F.char_length("text").cast("long").alias("chars_before"))
    return drop_recurring(docs).withColumn("chars_after", F.char_length("text").cast("long"))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without recurring lines, ``n_chars`` counted anew."""
    return drop_recurring(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)
