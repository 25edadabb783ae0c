"""Removal of lines that recur across documents, by templates as log parsers make them.

Lines are sorted into a tree of fixed depth: first by their number of tokens, then by the leading ones. Within a leaf, a
token that enough documents have at its place is part of the template; anything else there, and every token with a digit,
is a variable field. Templates that recur in enough documents are boilerplate. Near copies of a document count once.
Long lines that stand word for word in two documents are passages copied from one another, and are removed likewise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import BASE, bytes_hashes, hashed_slices, mixed, stored, whole_text, word_hashes, word_places
from edgeline.llm.near_copies import near_copies, text_key
from edgeline.sources.tables import table

FIELD = "<*>"


def words(line: Column) -> Column:
    return F.filter(F.split(line, r"\s+"), lambda t: t != "")


def tokens(line: Column) -> Column:
    """The line's tokens, those with digits replaced by a field mark."""
    split = words(line)
    return F.when(line.rlike("[0-9]"), F.transform(split, lambda t: F.when(t.rlike("[0-9]"), FIELD).otherwise(t))).otherwise(split)


def _hash_lines(batches: Iterator[pa.RecordBatch], depth: int, passage: int) -> Iterator[pa.RecordBatch]:
    """Hashes of each line's place in the tree, of its ``tokens``, and of its words if it has more than ``passage``.

    Lines without tokens are left out.
    """
    [field], _ = word_hashes(pa.array([FIELD]))
    for batch in batches:
        for first, texts in hashed_slices(batch.column("text")):
            data, begins, stops, ends = word_places(texts)
            plain = bytes_hashes(data, begins, stops)
            digits = np.append(0, np.cumsum((data >= ord("0")) & (data <= ord("9"))))
            masked = np.where(digits[stops] > digits[begins], field, plain)
            starts = np.append(0, ends[:-1])
            n = ends - starts
            place = (np.arange(len(plain)) - np.repeat(starts, n)).astype(np.uint64) * np.uint64(BASE)

            def hashed(words: np.ndarray, upto: np.ndarray) -> np.ndarray:
                total = np.append(np.uint64(0), np.cumsum(mixed(words + place)))
                return mixed(total[upto] - total[starts] + n.astype(np.uint64)).view(np.int64)

            found = [hashed(masked, np.minimum(ends, starts + depth)), hashed(masked, ends), hashed(plain, ends)]
            own = [batch.column(c).slice(first, len(texts)) for c in ("id", "hash", "at", "raw")]
            lines = pa.RecordBatch.from_arrays([*own, *map(pa.array, found[:2]), pa.array(found[2], mask=n <= passage)], ["id", "hash", "at", "raw", "leaf", "line", "passage"])
            yield lines.filter(pa.array(n > 0))


def held_often(lines: DataFrame, once: DataFrame, documents: int, *keys: str) -> DataFrame:
    """The ``keys`` of ``lines`` that at least ``documents`` groups have. Only groups of lines too rare by themselves are listed."""
    rare = lines.where(F.col("n") < documents).join(once.select("leaf", "line", "group"), ["leaf", "line"])
    often = rare.groupBy(*keys).agg(F.count_distinct("group").alias("have")).where(F.col("have") >= documents)
    return often.select(*keys).union(lines.where(F.col("n") >= documents).select(*keys)).distinct()


def recurring_lines(places: DataFrame, texts: DataFrame, documents: int, constant: float) -> DataFrame:
    """The lines that match a recurring template: hash ``line``, and ``template``.

    ``places`` has hashes of all lines: ``leaf``, ``line`` (tokens) and ``raw`` (the text), with the ``group`` of near copies
    that their document is in. Only the lines of leaves that enough groups reach are then looked up in ``texts`` (``raw``, ``text``).
    """
    once = places.groupBy("leaf", "line", "group").agg(F.min("raw").alias("raw"))
    counted = once.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.min("raw").alias("raw"))
    full = once.groupBy("leaf").agg(F.count_distinct("group").alias("all")).where(F.col("all") >= documents).select("leaf")
    found = texts.join(counted.join(full, "leaf"), "raw").dropDuplicates(["leaf", "line"])
    kept = stored(found.select("leaf", "line", "n", tokens(F.col("text")).alias("masked")), "leaf_lines")
    placed = kept.select("leaf", "line", "n", F.posexplode("masked").alias("at", "token"))
    common = held_often(placed.where(F.col("token") != FIELD), once, documents, "leaf", "at", "token")
    named = placed.join(common.withColumn("same", F.lit(True)), ["leaf", "at", "token"], "left")
    parts = F.collect_list(F.struct("at", F.when(F.col("same"), F.col("token")).otherwise(FIELD).alias("token")))
    share = F.avg(F.when(F.col("same"), 1.0).otherwise(0.0))
    templates = named.groupBy("leaf", "line").agg(F.max("n").alias("n"), F.xxhash64(F.sort_array(parts)).alias("template"), share.alias("share")).where(F.col("share") >= constant)
    often = held_often(templates, once, documents, "leaf", "template")
    return templates.join(often, ["leaf", "template"]).select("line", F.xxhash64("leaf", "template").alias("template"))


def without_recurring_lines(docs: DataFrame, documents: int = 10, depth: int = 3, constant: float = 0.6, passage: int = 50) -> DataFrame:
    """Drop lines whose template recurs in at least ``documents`` documents, all but the first one of each template.

    Lines of more than ``passage`` words are also dropped if they stand word for word in an earlier document.

    Near copies of a document count as one document and are treated alike, so they stay near copies; only documents with
    lines that could recur are grouped. The first line is in the
    document with the smallest id, and in its near copies, so no template is lost to the corpus. ``constant`` is the least
    share of a template's tokens that must be fixed. Columns stay as they are, but for ``text`` and, if there is one,
    ``n_chars``. All documents stay, those left empty too; null texts stay null. Repeated rows are treated alike.
    Lines without tokens are never dropped.
    """
    ident = [F.col("doc_id").cast("long").alias("id"), F.xxhash64(text_key()).alias("hash")]
    keyed = docs.select(F.struct("*").alias("row"), *ident)
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("of_hash"))
    whole = docs.select(*ident, F.split(whole_text(), "\n").alias("lines"))  # hashes each text once, not once for each line
    lines = whole.select("id", "hash", F.posexplode("lines").alias("at", "text"))
    raw = lines.select("id", "hash", "at", F.xxhash64("text").alias("raw"), "text")
    hashes = partial(_hash_lines, depth=depth, passage=passage)
    places = stored(raw.mapInArrow(hashes, "id long, hash long, at int, raw long, leaf long, line long, passage long"), "line_places")
    shared = F.min("hash") < F.max("hash")
    full = places.groupBy("leaf").agg(F.count("*").alias("n"), shared.alias("shared")).where(F.col("shared") & (F.col("n") >= documents))
    copied = places.where("passage is not null").groupBy("passage").agg(shared.alias("shared")).where("shared")
    places, long = places.join(full.select("leaf"), "leaf"), places.join(copied.select("passage"), "passage")
    holders = places.select("hash").union(long.select("hash")).distinct()
    some = docs.select("doc_id", "text").join(holders, F.xxhash64(text_key()) == F.col("hash"), "left_semi")
    hashed = near_copies(some).select(F.col("doc_id").alias("of"), F.xxhash64("text_key").alias("of_hash"), "class_id").distinct()
    groups = stored(hashed.select("of", "of_hash", F.coalesce("class_id", "of_hash").alias("group")), "line_groups")
    places, long = (stored(p.join(groups, same).drop("of", "of_hash"), "grouped_lines") for p in (places, long))
    recurring = recurring_lines(places, lines.select(F.xxhash64("text").alias("raw"), "text"), documents, constant)
    shared = long.groupBy("passage").agg(F.count_distinct("group").alias("have")).where("have > 1").select("passage")
    columns = ["id", "hash", "group", "at", "template"]
    found = places.join(recurring, "line").select(*columns).union(long.join(shared, "passage").withColumn("template", F.xxhash64(F.lit("passage"), "passage")).select(*columns))
    found = stored(found.groupBy("template", "group", "id", "hash").agg(F.sort_array(F.collect_set("at")).alias("at")), "recurring_places")
    first = found.groupBy("template").agg(F.min_by("group", F.struct(F.col("id").isNull(), "id", "hash")).alias("first"))
    later = F.when(F.col("group") == F.col("first"), F.slice("at", 2, F.size("at"))).otherwise(F.col("at"))
    dropped = found.join(first, "template").groupBy(F.col("id").alias("of"), F.col("hash").alias("of_hash")).agg(F.flatten(F.collect_list(later)).alias("drop"))
    joined = keyed.join(dropped.where(F.size("drop") > 0), same, "left")
    left = F.array_join(F.filter(F.split(F.col("row.text"), "\n"), lambda _, i: ~F.array_contains("drop", i)), "\n")
    changed = joined.select("row", F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(left).alias("left"))
    return changed.select(*(F.col("left").alias(c) if c == "text" else F.length("left").cast("long").alias(c) if c == "n_chars" else F.col("row")[c].alias(c) for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return without_recurring_lines(table(spark, tables_dir, "documents"))
