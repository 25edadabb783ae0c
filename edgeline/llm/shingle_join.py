"""Join texts whose sets of word shingles have a high Jaccard similarity, without missing any.

Two similar sets share one of their rarest shingles. Sets of about the same size that share one meet in a tile. There, a bitmap
of each set tells how many shingles two of them can have in common at most; only sorted arrays of those with enough are
intersected. Of each tile, just the links that connect more than others did are passed on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.functions.components import connected_components
from edgeline.llm.common import hashed_slices, mixed, shingle_hashes, stored, whole_text
from edgeline.sources.tables import table

COUNTERS = 2**20
SLICE = 2**14


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where those of each text begin, with the end of the last."""
    shingles, owner = shingle_hashes(pc.ascii_lower(texts), words)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def bitmap(shingles: np.ndarray) -> bytes:
    """Two to four bits for each shingle, set where an odd number of shingles fall."""
    size = 1 << max(6, len(shingles).bit_length() + 1)
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def folded(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, the longer ones folded to the length of the shortest."""
    size = min(map(len, bitmaps)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, size), axis=0) for b in bitmaps])


def _count(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """How many of a partition's sets hold shingles of each counter, in slices."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, texts in hashed_slices(batch.column("text")):
            shingles, _ = shingle_sets(texts, words)
            total += np.bincount((shingles >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
    slices = [total[i : i + SLICE].tobytes() for i in range(0, COUNTERS, SLICE)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array(slices)], ["slice", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, counts in zip(*(c.to_pylist() for c in batch.columns)):
            totals[place] = totals.get(place, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["slice", "counts"])


def _sign(batches: Iterator[pa.RecordBatch], words: int, similarity: float, counts: Callable[[], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Size, digest, bitmap and rarest shingles of each text's set: so many that a similar set has one of them among its own."""
    often = counts()
    for batch in batches:
        for first, texts in hashed_slices(batch.column("text")):
            shingles, begins = shingle_sets(texts, words)
            sizes = np.diff(begins)
            digests = [np.append(np.uint64(0), np.cumsum(mixed(shingles + np.uint64(k))))[begins] for k in (1, 2)]
            digests = np.stack([d[1:] - d[:-1] for d in digests], axis=1)
            bits = [bitmap(shingles[a:b]) for a, b in zip(begins, begins[1:])]
            order = np.lexsort((shingles, often[shingles >> np.uint64(44)], np.repeat(np.arange(len(texts)), sizes)))
            kept = np.where(sizes > 0, sizes - np.ceil(similarity * sizes - 1e-6).astype(np.int64) + 1, 0)
            ends = np.cumsum(kept)
            rare = shingles[order][np.repeat(begins[:-1] - ends + kept, kept) + np.arange(ends[-1] if len(ends) else 0)]
            rare = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(rare.view(np.int64)))
            own = [batch.column(c).slice(first, len(texts)) for c in ("row", "doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(sizes), pa.array([d.tobytes() for d in digests]), pa.array(bits), rare], ["row", "doc_id", "text_key", "n", "digest", "bits", "rare"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in hashed_slices(batch.column("text")):
            shingles, begins = shingle_sets(texts, words)
            found = [shingles[a:b].tobytes() for a, b in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("set").slice(first, len(texts)), pa.array(found, pa.binary())], ["set", "shingles"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The rows of each tile and part as lists; they follow each other."""
    held: dict[str, list] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        tile, part = (batch.column(c).to_numpy() for c in ("tile", "part"))
        cuts = np.flatnonzero((np.diff(tile) != 0) | (np.diff(part) != 0)) + 1
        rows = batch.to_pydict()
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if held and (held["tile"][0], held["part"][0]) != (rows["tile"][a], rows["part"][a]):
                yield held
                held = {}
            held = {c: held.get(c, []) + v[a:b] for c, v in rows.items()}
    if held:
        yield held


def possible(tile: dict[str, list], similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each leading row of a tile, the rows that may be similar to it by size and bitmap."""
    bits, n = folded(tile["bits"]), np.array(tile["n"])
    own, home = np.array(tile["own"]), np.array(tile["home"])
    for i in np.flatnonzero(tile["leads"]).tolist():
        apart = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)  # shingles that only one of the two has, at least
        both = n + n[i]
        common = np.minimum(both - apart, 2 * np.minimum(n, n[i]))  # twice, at most
        enough = common * (1 + similarity) >= 2 * similarity * both - 1e-6
        yield i, np.flatnonzero(enough & own & (home | home[i]))


def _hopeful(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The rows of each tile that may be similar to one of another group, unless the two meet in an earlier tile as well."""
    for tile in _tiles(batches):
        group, some = np.array(tile["component"]), np.zeros(len(tile["set"]), bool)
        homes, visits = (list(map(set, tile.pop(c))) for c in ("homes", "visits"))
        for i, others in possible(tile, similarity):
            for j in others[(group[others] != group[i]) & ~(some[i] & some[others])].tolist():
                if min(homes[i] & (homes[j] | visits[j]) or visits[i] & homes[j]) == tile["tile"][0]:
                    some[i] = some[j] = True
        yield pa.RecordBatch.from_pydict(tile).filter(pa.array(some))


def _links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links that connect all similar rows of a tile, beyond those already in one group."""
    for tile in _tiles(batches):
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
        sizes, group, links = np.array(tile["n"]), np.array(tile["component"]), []
        for i, others in possible(tile, similarity):
            others = others[group[others] != group[i]]
            if not len(others):
                continue
            values = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
            common = np.add.reduceat((sets[i][at] == values).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            near = others[common >= similarity * (sizes[others] + sizes[i] - common) - 1e-9]
            joined, which = np.unique(group[near], return_index=True)
            links += [(tile["set"][i], tile["set"][j]) for j in near[which].tolist()]
            group[np.isin(group, joined)] = group[i]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _dealt(members: DataFrame) -> DataFrame:
    """The rows of each tile in parts of about ``together`` rows; leading rows are in every part, but belong to one."""
    parts = F.ceil(F.col("size") / F.col("together")).cast("int")
    own = F.pmod(F.xxhash64("set"), parts).cast("int")
    rows = members.select("*", own.alias("at"), F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))).alias("part"))
    return rows.select("tile", F.col("part").cast("long").alias("part"), "set", "component", "n", "home", "leads", (F.col("part") == F.col("at")).alias("own"))


def joined(members: DataFrame, groups: DataFrame, bitmaps: DataFrame, shingles: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """``groups`` (``node``, ``component``) after connecting all similar sets that share a tile.

    In each tile, sets outside its largest group lead: all others are compared with them. Large tiles take several turns, until
    each such set has led. ``shingles`` returns the sorted arrays of the sets it is given.
    """
    def side_by_side(rows: DataFrame, by: Callable, result) -> DataFrame:
        return rows.repartition("tile", "part").sortWithinPartitions("tile", "part").mapInArrow(partial(by, similarity=similarity), result)

    met = [F.collect_list(F.when(F.col("home") == home, F.col("tile"))).alias(c) for c, home in (("homes", True), ("visits", False))]
    bitmaps = stored(members.groupBy("set").agg(*met).join(bitmaps, "set"), "bitmaps")
    members, turn = members.withColumn("led", F.lit(False)), 0
    while True:
        turn += 1
        placed = members.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
        held = placed.groupBy("tile", "component").agg(F.count("*").alias("n"), F.count_if(~F.col("led")).alias("open"))
        largest = F.max_by(F.struct("component", "open"), F.struct("n", "component"))
        tiles = held.groupBy("tile").agg(F.sum("n").alias("size"), largest["component"].alias("main"), (F.sum("open") - largest["open"]).alias("open"))
        leads = (F.col("component") != F.col("main")) & ~F.col("led") & (F.pmod(F.xxhash64("set", F.lit(turn)), F.col("open")) < F.col("together"))
        placed = stored(placed.join(tiles.where("open > 0"), "tile").withColumn("leads", leads), "tiles")
        if placed.isEmpty():
            return groups
        dealt = _dealt(placed).join(bitmaps, "set").select("tile", "part", "set", "component", "n", "home", "leads", "own", "bits", "homes", "visits")
        rows = stored(side_by_side(dealt, _hopeful, dealt.drop("homes", "visits").schema), "hopeful_tiles")
        links = side_by_side(rows.join(shingles(rows.select("set").distinct()), "set"), _links, "a long, b long")
        groups = connected_components(stored(groups.toDF("a", "b").union(links), "links"))
        members = placed.select("tile", "set", "n", "home", "together", (F.col("led") | F.col("leads")).alias("led"))


def size_tiles(held: DataFrame, similarity: float) -> DataFrame:
    """Sets that hold the same ``shingle``, in tiles of sizes that can be similar: each is at home in one and visits the next.

    Tiles with the same sets count once.
    """
    band = F.floor(F.log(F.col("n")) / -math.log(similarity) + 1e-9).cast("int")
    both = F.array(F.struct(band.alias("band"), F.lit(True).alias("home")), F.struct((band + 1).alias("band"), F.lit(False).alias("home")))
    placed = held.select("shingle", "set", "n", F.explode(both).alias("at")).select(F.xxhash64("shingle", "at.band").alias("tile"), "at.*", "set", "n")
    who = [F.sum(F.pmod(F.xxhash64("set", "home", F.lit(k)), F.lit(2**40))).alias(f"who_{k}") for k in (1, 2)]
    tiles = placed.groupBy("tile").agg(F.count("*").alias("size"), F.count_if("home").alias("at_home"), *who).where("size > 1 and at_home > 0")
    once = tiles.groupBy("size", "who_1", "who_2").agg(F.min("tile").alias("tile")).select("tile")
    together = F.greatest(F.lit(16), F.least(F.lit(1000), F.floor(F.pow(F.lit(similarity), F.col("band")) * 2**21))).cast("int")
    return placed.join(once, "tile").select("tile", "set", "n", "home", together.alias("together"))


def similar_texts(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents connected by texts whose sets of ``words``-word shingles have a Jaccard similarity of ``similarity``.

    One row per document: ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the smallest id of its group.
    Words stand between ASCII white space, and letters A to Z count as small ones. A text with fewer words has one shingle of
    them all. No link is missed, however many texts share a passage.

    Null texts count as empty. Texts without words have empty sets and are alone, even if there are several. Repeated rows are
    in one group; in a group without any id, ``component_id`` is null. Other columns are ignored, and an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.substring(F.unhex(F.sha2(whole_text(), 256)), 1, 16).alias("text_key"), whole_text().alias("text"))
    slices = texts.select("text").mapInArrow(partial(_count, words=words), "slice int, counts binary").repartition("slice").mapInArrow(_add, "slice int, counts binary")
    counts = np.zeros((COUNTERS // SLICE, SLICE), np.int64)
    for row in slices.collect():  # their number is fixed
        counts[row.slice] = np.frombuffer(row.counts, np.int64)
    often = spark.sparkContext.broadcast(counts.ravel())

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    signed = stored(numbered.mapInArrow(partial(_sign, words=words, similarity=similarity, counts=lambda: often.value), "row long, doc_id long, text_key binary, n long, digest binary, bits binary, rare array<bigint>"), "signed")
    one = F.min(F.struct("doc_id", "text_key"))
    sets = stored(signed.where("n > 0").groupBy("digest").agg(F.min("row").alias("set"), F.min("doc_id").alias("doc_id"), one.alias("one")), "sets")
    whole = signed.join(sets.select(F.col("set").alias("row")), "row", "left_semi").withColumnRenamed("row", "set")

    def shingles(wanted: DataFrame) -> DataFrame:
        keys = stored(sets.join(wanted, "set", "left_semi").select("set", F.col("one.doc_id").alias("id"), F.col("one.text_key").alias("key")), "wanted")
        chosen = texts.join(keys, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))).select("set", "text")
        return stored(chosen.mapInArrow(partial(_sets, words=words), "set long, shingles binary").dropDuplicates(["set"]), "shingles")

    # most similar sets share one of their three rarest shingles; after that, only shingles of several groups matter
    held = whole.select("set", "n", F.explode(F.slice("rare", 1, 3)).alias("shingle"))
    none = spark.createDataFrame([], "node long, component long")
    groups = joined(size_tiles(held, similarity), none, whole.select("set", "bits"), shingles, similarity)
    grouped = whole.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    held = grouped.select("set", "n", "component", F.explode("rare").alias("shingle"))
    apart = held.selectExpr("*", "min(component) over (partition by shingle) as low", "max(component) over (partition by shingle) as high").where("low < high")
    groups = joined(size_tiles(stored(apart.select("shingle", "set", "n"), "shared"), similarity), groups, whole.select("set", "bits"), shingles, similarity)

    classes = sets.select("set", "digest", "doc_id").join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    named = classes.join(classes.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select("digest", "component_id")
    rows = signed.select("doc_id", "n", "digest").join(named, "digest", "left")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of similar documents of the whole table."""
    return similar_texts(table(spark, tables_dir, "documents"))
