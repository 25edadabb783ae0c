"""Exact copies of documents, found by content-defined chunks.

A text is cut where its own content says so, hence equal passages give equal chunks. Chunks get verified identifiers
and documents are compared as ordered lists of these, so a text is read once and never moved.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import as_bytes, stored, text_slices, whole_text
from edgeline.sources.tables import table

WHITE_SPACE = re.compile(rb"[ \t-\r]+")
#: Odd factor that spreads the 8 bytes before a place over the high bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def cuts(text: bytes, mean: int) -> list[int]:
    """Ends of the chunks: behind each 8 bytes whose product with ``SPREAD`` is small, which is one place in ``mean``."""
    if len(text) < 8:
        return [len(text)]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), 8)
    values = np.ascontiguousarray(windows).view("<u8")[:, 0]
    found = np.flatnonzero(values * SPREAD < np.uint64(2**64 // mean)) + 8
    return [*found[found < len(text)].tolist(), len(text)]


def _recipes(batches: Iterator[pa.RecordBatch], mean: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            whole, chunks = [], []
            for text in as_bytes(texts):
                text = WHITE_SPACE.sub(b" ", text)
                ends = cuts(text, mean)
                whole.append(hashlib.sha256(text).hexdigest())
                chunks.append([hashlib.sha256(text[a:b]).digest() for a, b in zip([0, *ends], ends)])
            columns = [batch.column(0).slice(first, len(texts)), pa.array(whole), pa.array(chunks, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_sha256", "chunks"])


def chunk_recipes(docs: DataFrame, mean: int = 2048, id_bytes: int = 8) -> DataFrame:
    """Per document (``doc_id``, ``text_sha256``) its ``recipe``: the identifiers of its chunks in order.

    An identifier is the first ``id_bytes`` bytes of the chunk's SHA-256. Where chunks with different SHA-256 share these, each
    gets its place among them as well, so equal identifiers always mean equal chunks.
    """
    pairs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    cut = stored(pairs.mapInArrow(partial(_recipes, mean=mean), "doc_id long, text_sha256 string, chunks array<binary>"), "chunks")
    short = F.substring("chunk", 1, id_bytes)
    distinct = cut.select(F.explode("chunks").alias("chunk")).distinct().select("chunk", short.alias("short"))
    shared = distinct.groupBy("short").agg(F.sort_array(F.collect_list("chunk")).alias("same")).where(F.size("same") > 1)
    if shared.isEmpty():
        return cut.select("doc_id", "text_sha256", F.transform("chunks", lambda c: F.substring(c, 1, id_bytes)).alias("recipe"))
    places = shared.select(F.posexplode("same").alias("place", "chunk"))
    parts = cut.select("doc_id", "text_sha256", F.posexplode("chunks").alias("at", "chunk")).distinct().join(places, "chunk", "left")
    named = parts.select("doc_id", "text_sha256", "at", F.concat(short, F.encode(F.coalesce(F.col("place").cast("string"), F.lit("")), "UTF-8")).alias("id"))
    recipes = named.groupBy("doc_id", "text_sha256").agg(F.sort_array(F.collect_list(F.struct("at", "id")))["id"].alias("recipe"))
    rows = cut.select(F.col("doc_id").alias("of"), F.col("text_sha256").alias("sha"))
    return rows.join(recipes, F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256"))).select("doc_id", "text_sha256", "recipe")


def exact_copies(docs: DataFrame, mean: int = 2048) -> DataFrame:
    """Group documents whose texts are equal once each run of ASCII white space is one space.

    One row per document: ``keep_id``, the smallest ``doc_id`` of its group, ``group_size``, and whether it is ``kept``.
    Null and empty texts form a group. Of repeated rows with the kept id, all are marked as kept; a group whose ids
    are all null keeps them all, and null ids are otherwise never kept.
    """
    recipes = stored(chunk_recipes(docs, mean), "recipes")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(table(spark, tables_dir, "documents"))
