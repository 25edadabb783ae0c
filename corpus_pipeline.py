"""Prepare a text corpus for training: reject poor documents, drop boilerplate lines and near copies, mask personal data, and
pack the rest into training sequences.

Each stage takes the documents that the one before it kept. ``run`` applies all of them; intermediate tables are written to
the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import stored, whole_text
from edgeline.llm.line_templates import without_recurring_lines
from edgeline.llm.near_copies import without_near_copies
from edgeline.llm.packing import pack_documents
from edgeline.llm.personal_data import masked, personal_spans
from edgeline.llm.quality import quality_scores
from edgeline.sources.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.5."""
    return quality_scores(docs, table(spark, sf_dir, "labels")).where("score >= 0.5").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return without_recurring_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind."""
    found = docs.select(F.struct("*").alias("row"), whole_text().alias("text")).withColumn("spans", personal_spans(F.col("text")))
    text = found.select("row", masked(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return text.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-copy dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
