"""Decoding the saved answers of the series and survey services.

An answer is kept as received, one row per request.  Answers that failed or
were cut off are set aside whole, with the reason; the others are decoded
into typed values.  When several answers hold the same value, the one saved
last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.values import parse_number, value_status
from areastat.session import new_run_folder
from areastat.sources.sinks import write_table
from areastat.sources.tables import Tables

SERIES_ANSWER = "struct<realtime_start: string, observations: array<struct<date: string, value: string>>>"
SURVEY_ANSWER = "array<array<string>>"

# Columns of a survey answer that name the area; all others are variable codes
# with the suffix E (estimate) or M (margin of error).
AREA_COLUMNS = ("NAME", "state", "county", "us")


def one_document(body: str, schema: str) -> Column:
    """The JSON text read with ``schema``; null unless it is exactly one complete document.

    The parser stops at the end of the first document.  Inside brackets it has to
    read on, so text that follows the document makes the whole body unusable.
    """
    parsed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<{schema}>")
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def failure(usable: Column) -> Column:
    """Why an answer can't be used; null if it can."""
    return (F.when(usable, F.lit(None).cast("string"))
            .when(F.col("body").isNull(), F.lit("no body"))
            .when(F.col("body").rlike(r'^\s*\{\s*"error_'), F.lit("error message"))
            .otherwise(F.lit("incomplete or not in the expected form")))


def series_answers(answers: DataFrame) -> DataFrame:
    """The answers with ``vintage_date``, ``observations`` and the ``reason`` why one can't be used."""
    parsed = answers.withColumn("_answer", one_document("body", SERIES_ANSWER))
    shown = F.trim("_answer.realtime_start").try_cast("date")
    usable = shown.isNotNull() & F.col("_answer.observations").isNotNull()
    return parsed.select("series_id", "fetched_at", "source_file", shown.alias("vintage_date"),
                         F.col("_answer.observations").alias("observations"), failure(usable).alias("reason"))


def series_values(answers: DataFrame) -> DataFrame:
    """One row per series, vintage and period over all usable answers.

    An observation whose value is neither a number nor missing counts as absent,
    so an earlier answer's value stays.
    """
    rows = (answers.filter(F.col("reason").isNull())
            .select("series_id", "vintage_date", "fetched_at", "source_file", F.inline("observations"))
            .withColumn("date", F.trim("date").try_cast("date"))
            .filter(F.col("date").isNotNull() & (value_status("value") != "bad")))
    last = F.max(F.struct("fetched_at", "source_file", parse_number("value").alias("value")))
    return (rows.groupBy("series_id", "vintage_date", "date").agg(last.alias("_last"))
            .select("series_id", "vintage_date", "date", "_last.value", "_last.fetched_at"))


def survey_answers(answers: DataFrame) -> DataFrame:
    """The answers with their ``header``, ``areas`` and the ``reason`` why one can't be used."""
    parsed = answers.withColumn("_answer", one_document("body", SURVEY_ANSWER))
    header = F.get("_answer", F.lit(0))
    return parsed.select(F.trim("year").try_cast("int").alias("year"), "fetched_at", "source_file",
                         header.alias("header"), F.expr("slice(_answer, 2, greatest(size(_answer), 1))").alias("areas"),
                         failure(header.isNotNull()).alias("reason"))


def cell(name: str | Column) -> Column:
    """An area's cell in the named column of its answer; null if there is no such column."""
    return F.get("area", F.array_position("header", name) - 1)


def survey_values(answers: DataFrame) -> DataFrame:
    """One row per area, year and variable named in a usable answer, also where its cells are null."""
    codes = F.filter("header", lambda c: ~c.isin(*AREA_COLUMNS) & c.rlike("[EM]$"))
    variables = F.array_distinct(F.transform(codes, lambda c: F.regexp_replace(c, "[EM]$", "")))
    geoid = (F.when(cell("county").isNotNull(), F.concat(cell("state"), cell("county")))
             .otherwise(F.coalesce(cell("state"), F.when(cell("us").isNotNull(), F.lit("1")))))
    moe = parse_number("moe")
    rows = (answers.filter(F.col("reason").isNull())
            .select("year", "fetched_at", "source_file", "header", variables.alias("variables"),
                    F.explode("areas").alias("area"))
            .select("year", "fetched_at", "source_file", geoid.alias("geoid"), F.trim(cell("NAME")).alias("name"),
                    F.inline(F.transform("variables", lambda v: F.struct(
                        v.alias("variable"), cell(F.concat(v, F.lit("E"))).alias("estimate"),
                        cell(F.concat(v, F.lit("M"))).alias("moe")))))
            .filter(F.col("geoid").isNotNull()))
    last = F.max(F.struct("fetched_at", "source_file", "name", parse_number("estimate").alias("estimate"),
                          F.when(moe >= 0, moe).alias("moe")))
    return (rows.groupBy("geoid", "year", "variable").agg(last.alias("_last"))
            .select("geoid", "year", "variable", "_last.name", "_last.estimate", "_last.moe"))


def _store(spark: SparkSession, answers: DataFrame, values: DataFrame, target: str) -> DataFrame:
    unusable = answers.filter(F.col("reason").isNotNull()).select("source_file", "reason").distinct()
    write_table(unusable, f"{target}/unusable")
    write_table(values, f"{target}/values")
    return spark.read.parquet(f"{target}/values")


def decode_series_responses(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed values of the saved series answers: ``values`` in a new folder, beside the ``unusable`` answers."""
    answers = series_answers(Tables(spark, data_dir).series_responses)
    return _store(spark, answers, series_values(answers), output or new_run_folder(spark, "series_responses"))


def decode_survey_responses(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed estimates of the saved survey answers: ``values`` in a new folder, beside the ``unusable`` answers."""
    answers = survey_answers(Tables(spark, data_dir).survey_responses)
    return _store(spark, answers, survey_values(answers), output or new_run_folder(spark, "survey_responses"))
