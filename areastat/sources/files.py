"""Readers of saved source files.

The employment and GDP services answer one request at a
time; their saved responses are folders of small files.  Each decoder here
is one Spark scan over a whole folder (any number of files), with a
declared schema, giving the typed long rows the jobs read.  Decoding once
and storing the result as Parquet (the ``ingest_*`` jobs) keeps the many
small files out of every later job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Regional GDP response: {"BEAAPI": {"Results": {"Data": [{...}, ...]}}}
REGIONAL_FIELDS = ("Code", "GeoFips", "GeoName", "TimePeriod", "CL_UNIT", "UNIT_MULT", "DataValue", "NoteRef")
NATIONAL_FIELDS = ("TableName", "SeriesCode", "LineNumber", "LineDescription", "TimePeriod", "METRIC_NAME",
                   "CL_UNIT", "UNIT_MULT", "DataValue", "NoteRef")


def _bea_schema(fields: Iterable[str]) -> StructType:
    row = StructType([StructField(f, StringType()) for f in fields])
    return StructType([StructField("BEAAPI", StructType([StructField("Results", StructType([
        StructField("Data", ArrayType(row))]))]))])


EMPLOYMENT_TEXT = ("area_fips", "industry_code", "qtr", "disclosure_code")
EMPLOYMENT_INTS = ("own_code", "agglvl_code", "size_code", "year")
EMPLOYMENT_LONGS = ("annual_avg_estabs", "annual_avg_emplvl", "total_annual_wages", "annual_avg_wkly_wage", "avg_annual_pay")
EMPLOYMENT_COLUMNS = ("area_fips", "own_code", "industry_code", "agglvl_code", "size_code", "year", "qtr",
                      "disclosure_code", *EMPLOYMENT_LONGS)


def read_employment_csv(spark: SparkSession, paths: str | list[str], width: int = 64) -> DataFrame:
    """Annual employment file rows from CSV slices, read by header name.

    Each file's own header says where its columns are, so files with more,
    fewer or reordered columns (up to ``width``) are read in one scan; a column that a file
    lacks is null, and so is a field of one space.  A file is read whole by one task: a slice holds
    the areas of one year, period and industry.
    """
    fields = ", ".join(f"_{k} string" for k in range(width))
    lines = F.split(F.regexp_replace("value", "^\ufeff", ""), "\r?\n")
    header = F.transform(F.split(F.col("lines")[0], ","), lambda c: F.trim(F.regexp_replace(c, '"', "")))
    # Where each column stands in the file, from 1 on; 0 if it is missing.
    places = F.array(*[F.array_position("header", name).cast("int") for name in EMPLOYMENT_COLUMNS])
    rows = (spark.read.text(paths, wholetext=True).select(lines.alias("lines"))
            .withColumn("header", header).withColumn("places", places)
            .select("places", F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"))
            .filter("trim(line) <> ''")
            .select("places", F.from_csv("line", fields, {"nullValue": " "}).alias("row"))
            .select("places", F.array(*[F.col(f"row._{k}") for k in range(width)]).alias("row")))
    columns = []
    for k, name in enumerate(EMPLOYMENT_COLUMNS):
        c = F.get("row", F.col("places")[k] - 1)
        if name not in EMPLOYMENT_TEXT:
            c = F.trim(c).try_cast("int" if name in EMPLOYMENT_INTS else "long")
        columns.append(c.alias(name))
    return rows.select(*columns)


def read_bea_responses(spark: SparkSession, path: str, national: bool = False,
                       multi_line: bool = True) -> DataFrame:
    """Rows of saved GDP responses (regional or national table), all text.

    With ``multi_line`` each file is one response document; otherwise each
    line of a file is one response (responses saved as JSON lines).
    """
    fields = NATIONAL_FIELDS if national else REGIONAL_FIELDS
    raw = spark.read.schema(_bea_schema(fields)).option("multiLine", multi_line).json(path)
    return raw.select(F.inline("BEAAPI.Results.Data")).select(*fields)


def read_tab_file(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated table with a header, all columns text, outer spaces trimmed."""
    return (spark.read.option("header", True).option("sep", "\t")
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .option("inferSchema", False).csv(path))


WHITESPACE_TOKEN = r'"[^"]*"|\S+'


def read_whitespace_file(spark: SparkSession, path: str,
                         columns: list[str] | None = None) -> DataFrame:
    """A whitespace-separated table with header lines; "quoted" fields may hold spaces.

    ``columns`` declares the header; every line equal to it (one per saved
    file) is dropped.  Without it the first line read names the columns.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    tokens = F.transform(F.regexp_extract_all("value", F.lit(WHITESPACE_TOKEN), 0),
                         lambda t: F.regexp_replace(t, r'^"|"$', ""))
    parsed = lines.select(tokens.alias("t"))
    names = columns
    if names is None:
        header = parsed.first()
        if header is None:
            return spark.createDataFrame([], StructType([]))
        names = list(header["t"])
    body = parsed.filter(F.col("t") != F.array(*[F.lit(n) for n in names]))
    return body.select(*[F.col("t")[i].alias(n) for i, n in enumerate(names)])
