"""Near copies of documents: ProbMinHash signatures, banding, and exact verification.

Each distinct shingle of a text, weighted by how often it occurs, sends arrivals of a Poisson process to random registers
of the text's signature. A register keeps the shingle that came first. Two texts agree on a register with a probability
that is their probability Jaccard similarity. A text that repeats shingles has a second signature in which each of them
weighs 1, so that it also meets the texts with nearly the same set. Texts that agree on a whole band of registers are then
compared by their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.functions.components import connected_components
from edgeline.llm.common import hashed_slices, mixed, shingle_hashes, stored, whole_text
from edgeline.sources.tables import table

GOLDEN = 0x9E3779B97F4A7C15


def distinct_shingles(shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text by 40 bits of their hashes, the text each is from, and how often it occurs there."""
    held = np.sort(owner.astype(np.uint64) << np.uint64(40) | shingles >> np.uint64(24))
    first = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]])[: len(held)])
    return held[first] << np.uint64(24), (held[first] >> np.uint64(40)).astype(np.int64), np.diff(np.append(first, len(held)))


def signatures(shingles: np.ndarray, owner: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row for each text; a text without shingles has zeros.

    In each round every shingle has its next arrival, in a time drawn from its own hash. It stops once it comes later
    than all registers of its text were taken.
    """
    shingles, owner, weight = distinct_shingles(shingles, owner)
    shingles = mixed(shingles)
    taken, kept = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    time, step = np.zeros(len(shingles)), 0
    while len(shingles):
        turns = step + 1 + np.arange(max(1, min(64, 20_000 // len(shingles))), dtype=np.uint64)[:, None]  # several at once for the last few
        step += len(turns)
        drawn = mixed(shingles + turns * np.uint64(GOLDEN))
        waits = -np.log((drawn >> np.uint64(11)).astype(float) / 2**53 + 2**-54) / weight
        times = np.cumsum(np.concatenate([time[None], waits]), axis=0)[1:]
        place = owner * registers + (mixed(drawn) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(taken, place.ravel(), times.ravel())
        turn, won = np.nonzero(taken[place] == times)
        kept[place[turn, won]] = shingles[won]
        time = times[-1]
        early = time < taken.reshape(texts, registers).max(axis=1)[owner]
        shingles, owner, weight, time = shingles[early], owner[early], weight[early], time[early]
    return kept.reshape(texts, registers)


def _buckets(shingles: np.ndarray, owner: np.ndarray, texts: int, bands: int, rows: int) -> np.ndarray:
    """A hash of each band of each text's signature."""
    kept = signatures(shingles, owner, texts, bands * rows).reshape(texts, bands, rows)
    total = np.tile(np.arange(bands, dtype=np.uint64), (texts, 1))
    for i in range(rows):
        total = mixed(total * np.uint64(3) + kept[:, :, i])
    return total.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in hashed_slices(batch.column("text")):
            shingles, owner = shingle_hashes(texts, words)
            found = [[]] * len(texts)
            buckets = _buckets(shingles, owner, len(texts), bands, rows)
            for i in np.unique(owner).tolist():
                found[i] = buckets[i].tolist()
            once, holder, times = distinct_shingles(shingles, owner)
            repeating = np.unique(holder[times > 1])
            chosen = np.isin(holder, repeating)
            at = np.searchsorted(repeating, holder[chosen])
            for i, more in zip(repeating.tolist(), _buckets(once[chosen], at, len(repeating), bands, rows).tolist()):
                found[i] = sorted({*found[i], *more})
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, len(texts)) for c in ("doc_id", "text_key")), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "text_key", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles as sorted 32-bit hashes."""
    for batch in batches:
        for first, texts in hashed_slices(batch.column("text")):
            shingles, owner = shingle_hashes(texts, words)
            parts = np.split((shingles >> np.uint64(32)).astype("<u4"), np.searchsorted(owner, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_arrays([batch.column("text_key").slice(first, len(texts)), pa.array([np.unique(p).tobytes() for p in parts], pa.binary())], ["text_key", "shingles"])


def group_links(sets: list[np.ndarray], leaders: list[int], similarity: float) -> list[tuple[int, int]]:
    """Links that connect every set with the leaders whose Jaccard similarity reaches ``similarity``, directly or through others."""
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    sizes = np.array([len(sets[i]) for i in leaders])
    values = np.concatenate([sets[i] for i in leaders])
    order = np.argsort(values, kind="stable")
    values, holder = values[order], np.repeat(np.arange(len(leaders)), sizes)[order]
    for i, own in enumerate(sets):
        a, b = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        n = b - a
        hits = holder[np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        shared = np.bincount(hits, minlength=len(leaders))
        for j in np.flatnonzero(shared >= similarity * (len(own) + sizes - shared) - 1e-9).tolist():
            if top(i) != top(leaders[j]):
                root[top(i)] = top(leaders[j])
                links.append((i, leaders[j]))
    return links


def _link(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """``group_links`` for each run of rows with the same bucket and part."""
    held: list[tuple] = []

    def linked() -> list[tuple[bytes, bytes]]:
        leaders = [i for i, r in enumerate(held) if r[3]]
        found = group_links([np.frombuffer(r[4], "<u4") for r in held], leaders, similarity) if leaders else []
        return [(held[i][2], held[j][2]) for i, j in found]

    def rows(links: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        links = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[0][:2] != row[:2]:
                links += linked()
                held = []
            held.append(row)
        yield rows(links)
    yield rows(linked() if held else [])


def _compare(members: DataFrame, sets: DataFrame, similarity: float, together: int) -> DataFrame:
    """Links between the leaders of each bucket and its other members, which are dealt out in parts of about ``together``."""
    parts = F.ceil(F.col("n") / together).cast("int")
    own = F.array(F.pmod(F.xxhash64("text_key"), parts).cast("int"))
    dealt = members.select("bucket", "text_key", "leads", F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), parts - 1)).otherwise(own)).alias("part"))
    rows = dealt.join(sets, "text_key").select("bucket", "part", "text_key", "leads", "shingles")
    return rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(partial(_link, similarity=similarity), "a binary, b binary")


def near_links(members: DataFrame, sets: DataFrame, similarity: float, together: int) -> DataFrame:
    """Links that connect all texts that share a bucket and are similar enough, without listing all pairs.

    Up to about ``together`` members of a bucket lead: every member is compared with them. In small buckets these are
    all. In larger ones, members outside the largest connected group lead next, until each of them has led: then any two
    members are connected or have been compared.
    """
    def leads(turn: int, among: str) -> Column:
        return F.pmod(F.xxhash64("text_key", F.lit(turn)), F.col(among)) < together

    members = members.withColumn("leads", leads(0, "n"))
    links = stored(_compare(members, sets, similarity, together), "links")
    large = stored(members.where(F.col("n") > together).withColumn("led", F.col("leads")), "large_buckets")
    turn = 0
    while not large.isEmpty():
        turn += 1
        groups = connected_components(links).withColumnRenamed("node", "text_key")
        placed = large.join(groups, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
        main = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        outside = (F.col("component") != F.col("main")) & ~F.col("led")
        placed = placed.join(main, "bucket").withColumn("outside", outside)
        open_ = placed.groupBy("bucket").agg(F.count_if("outside").alias("open")).where("open > 0")
        large = placed.join(open_, "bucket").withColumn("leads", F.col("outside") & leads(turn, "open")).withColumn("led", F.col("led") | F.col("leads"))
        large = stored(large.select("bucket", "n", "text_key", "leads", "led"), "large_buckets")
        links = stored(links.union(_compare(large, sets, similarity, together)), "links")
    return links


def text_key() -> Column:
    """The first 16 bytes of the text's SHA-256."""
    return F.substring(F.unhex(F.sha2(whole_text(), 256)), 1, 16)


def near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8, bands: int = 24, rows: int = 5, together: int = 1000) -> DataFrame:
    """Group documents that are connected by texts whose sets of ``words``-word shingles have a Jaccard similarity of ``similarity``.

    One row per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``class_size``, and ``text_key``, the
    first 16 bytes of its text's SHA-256. With 24 bands of 5 registers, a pair at the threshold meets in a band with a
    probability of 0.9999, also where one of them repeats a passage.

    Equal texts are always in one class, null and empty ones too. A text without words is like no other. In a class
    without any id, ``class_id`` is null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), whole_text().alias("text"))
    signed = stored(texts.mapInArrow(partial(_sign, words=words, bands=bands, rows=rows), "doc_id long, text_key binary, buckets array<bigint>"), "signatures")
    distinct = signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("buckets").alias("buckets"))
    members = distinct.select("text_key", "doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("who")).where("n > 1")
    shared = shared.groupBy("n", "who").agg(F.min("bucket").alias("bucket"))  # buckets with the same members count once
    members = stored(members.join(shared, "bucket").select("bucket", "n", "text_key", "doc_id"), "buckets")

    wanted = members.select(F.col("text_key").alias("key"), F.col("doc_id").alias("id")).distinct()
    chosen = texts.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text_key", "text")
    sets = stored(chosen.mapInArrow(partial(_sets, words=words), "text_key binary, shingles binary").dropDuplicates(["text_key"]), "shingles")
    groups = connected_components(near_links(members.drop("doc_id"), sets, similarity, together))

    classes = distinct.select("text_key", "doc_id", "copies").join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
    classes = stored(classes.withColumn("component", F.coalesce("component", "text_key")), "classes")
    sizes = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    named = classes.join(sizes, "component").select("text_key", "class_id", "class_size")
    return signed.select("doc_id", "text_key").join(named, "text_key").select("doc_id", "class_id", "class_size", "text_key")


def without_near_copies(docs: DataFrame, **how) -> DataFrame:
    """The documents with one of each class of near copies: the one with the smallest id, and once if its row is repeated.

    Of a class without any id, one text stays. All columns are kept as they are.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    classes = near_copies(docs, **how).withColumn("component", F.coalesce(F.col("class_id").cast("string"), F.hex("text_key")))
    first = classes.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_key().alias("key"))
    kept = keyed.join(first, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")))
    return kept.dropDuplicates(["id", "key"]).select("row.*")


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document, and whether the document stands for it."""
    found = near_copies(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
