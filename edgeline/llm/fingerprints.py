"""Document fingerprints: sketches that keep every shingle hash below a fixed fraction of all hash values.

Two sketches can be merged or compared whatever the lengths of their texts. All work is done by Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import let, stored, whole_text
from edgeline.sources.tables import table

ALL = 2**63 - 1


def sketch(text: Column, words: int = 5, fraction: float = 1 / 16, least: int = 32) -> Column:
    """The sketch of a text: ``hashes`` in ascending order, and the ``bound`` below which none is missing.

    Hashed are all runs of ``words`` words, or the whole text if it is shorter; hashes are 63-bit. Kept are those below
    ``fraction`` of the range, and at least the ``least`` smallest ones, so that short texts can be compared too. A text
    without words has no hashes.
    """
    below = int(ALL * fraction)

    def shingles(hashed: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashed) - (words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashed, i, F.lit(words))).bitwiseAND(F.lit(ALL)))

    def kept(found: Column) -> Column:
        small = F.array_distinct(F.filter(found, lambda h: h <= below))
        more = let(F.array_sort(F.array_distinct(found)), lambda s: F.struct(F.slice(s, 1, least).alias("hashes"), F.when(F.size(s) > least, s[least - 1]).otherwise(F.lit(ALL)).alias("bound")))
        return let(small, lambda s: F.when(F.size(s) >= least, F.struct(F.array_sort(s).alias("hashes"), F.lit(below).alias("bound"))).otherwise(more))

    split = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    none = F.struct(F.array().cast("array<bigint>").alias("hashes"), F.lit(ALL).alias("bound"))
    return let(F.transform(split, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) == 0, none).otherwise(let(shingles(h), kept)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other one has, from 0 to 1; two empty texts are alike."""
    def shared(x: Column, y: Column) -> Column:
        least = F.least(F.size(x), F.size(y))
        return F.when(least > 0, F.size(F.array_intersect(x, y)) / least).otherwise(0.0)

    bound = F.least(a["bound"], b["bound"])
    cut = lambda s: F.filter(s["hashes"], lambda h: h <= bound)
    return F.when(a["hashes"] == b["hashes"], 1.0).otherwise(let(F.struct(cut(a).alias("a"), cut(b).alias("b")), lambda s: shared(s["a"], s["b"])))


def merged(a: Column, b: Column) -> Column:
    """The sketch of both texts' shingles together."""
    bound = F.least(a["bound"], b["bound"])
    return F.struct(F.filter(F.array_sort(F.array_union(a["hashes"], b["hashes"])), lambda h: h <= bound).alias("hashes"), bound.alias("bound"))


def as_text(a: Column) -> Column:
    """A sketch as text: its bound, then its hashes, in hexadecimal digits."""
    return F.concat(F.hex(a["bound"]), F.lit(":"), F.array_join(F.transform(a["hashes"], lambda h: F.hex(h)), ","))


def next_documents(docs: DataFrame) -> DataFrame:
    """For each document (``doc_id``, ``text_hash``) the one that follows in descending order, and the first after the last.

    Ranges of ids are ordered side by side; only the first document of each range meets those of the others. Repeated
    rows count once; documents without an id come last.
    """
    keys = docs.select("doc_id", "text_hash", "n_chars").repartitionByRange(F.desc("doc_id"), F.desc("text_hash"))
    ranges = stored(keys.withColumn("range", F.spark_partition_id()), "document_order").distinct()
    order = "struct(coalesce(doc_id, -9223372036854775808L) as id, doc_id is not null as known, text_hash, doc_id)"
    ordered = ranges.withColumn("key", F.expr(order))
    after = ordered.withColumn("following", F.expr("lead(key) over (partition by range order by key desc)"))
    heads = ordered.groupBy("range").agg(F.max("key").alias("head"))  # one row for each partition
    heads = heads.selectExpr("range", "coalesce(lead(head) over (order by range), first(head) over (order by range)) as next_head")
    next_key = F.coalesce("following", "next_head")
    return after.join(heads, "range").select("doc_id", "text_hash", "n_chars", next_key["doc_id"].alias("next_id"), next_key["text_hash"].alias("next_hash"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, whose last third is taken from the start of the next document.

    ``near_edited`` and ``near_next`` tell how much a document's fingerprint is like the edited text's and the next
    document's. A null text counts as empty. Rows with the same id and text have the same result, one for each of them.
    """
    same = lambda a, b: F.expr(f"{a}doc_id <=> {b}_id and {a}text_hash = {b}_hash")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    order = stored(next_documents(texts.withColumn("n_chars", F.length("text"))), "next_documents")
    wanted = order.select(F.col("doc_id").alias("for_id"), F.col("text_hash").alias("for_hash"), "next_id", "next_hash", F.floor(F.col("n_chars") / 3).cast("int").alias("n"))
    starts = texts.join(wanted, same("", "next")).select("for_id", "for_hash", "next_id", "next_hash", "n", F.substring("text", F.lit(1), F.col("n")).alias("start"))
    both = texts.join(starts.dropDuplicates(["for_id", "for_hash"]), same("", "for"))
    edited = both.select("doc_id", "text_hash", "next_id", "next_hash", "text", F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("n")), "start").alias("edited"))
    found = stored(edited.select("doc_id", "text_hash", "next_id", "next_hash", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("changed")), "fingerprints")
    others = found.select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), F.col("own").alias("other")).dropDuplicates(["of_id", "of_hash"])
    near = found.join(others, F.expr("next_id <=> of_id and next_hash = of_hash"))
    return near.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("other")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(table(spark, tables_dir, "documents"))
