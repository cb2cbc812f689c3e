"""Prepares a text corpus for training: five stages from raw documents to token ids.

Each stage is a function of (spark, docs, data_dir).  It gets what the stage
before it kept, and what it returns is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastat.llm import decontamination, line_templates, near_duplicates, pieces, toxicity
from areastat.llm.frames import saved
from areastat.session import table_path

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("line_templates", line_templates.clean_lines),
    ("near_duplicates", near_duplicates.keep_first),
    ("decontamination", decontamination.drop_contaminated),
    ("tokens", pieces.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that pass every stage, with their token ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
