"""Periodic runs in texts: stretches that repeat the same words over and over, found exactly at any length and period.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words so that equal stretches of a document have equal
names. Where a stretch occurs again within twice its length, the distance may be a period. Comparing names from long to short
shows how far the repetition reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeline.llm.common import text_slices


def _order(*keys: np.ndarray) -> np.ndarray:
    """Places in ascending order of ``keys``, which are not negative; the first one counts most."""
    bits = [int(k.max(initial=0)).bit_length() for k in keys]
    if sum(bits) > 63:
        return np.lexsort(keys[::-1])
    packed = np.zeros(len(keys[0]), np.int64)
    for key, size in zip(keys, bits):
        packed = packed << size | key
    return np.argsort(packed)


def basic_factors(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For stretches of 1, 2, 4, ... words: their names by place, and for each place the next one with an equal stretch.

    Stretches that occur once in their document have no name (-1), and places without a next one have 0. A longer stretch can
    only recur if both its halves do, so there are ever fewer to name.
    """
    at, first, second, length = np.arange(len(words)), owner, words, 1
    while True:
        order = _order(first, second, at)
        at, first, second = at[order], first[order], second[order]
        same = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
        if not same.any():
            return
        following, names = np.zeros(len(words), np.int32), np.full(len(words), -1, np.int32)
        following[at[:-1][same]] = at[1:][same]
        again = np.append(same, False) | np.append(False, same)
        names[at[again]] = np.cumsum(np.append(True, ~same))[again]
        yield names, following
        at = at[again]
        at = at[at + length < len(words)]
        at = at[names[at + length] >= 0]
        first, second = names[at], names[at + length]
        length *= 2


def proposed(following: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places, and distances from ``length`` to twice that, at which a stretch of ``length`` words occurs again.

    Occurrences close to each other form an arithmetic progression, inside a run of a shorter period. So places whose stretch
    recurs within half its length are no starts: every run with a period in this range has others.
    """
    start = np.flatnonzero(following)
    start = start[2 * (following[start] - start) > length]
    at, found = following[start], [(start[:0], start[:0])]
    while len(start):
        near = at - start < 2 * length
        start, at = start[near], at[near]
        far = at - start >= length
        found.append((start[far], (at - start)[far]))
        more = following[at] > 0
        start, at = start[more], following[at[more]]
    starts, distances = zip(*found)
    return np.concatenate(starts), np.concatenate(distances)


def find_runs(words: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """All runs as rows of start, length and period, in ascending order.

    ``words`` are numbered so that equal words are equal, and ``owner`` numbers the document of each in ascending order. A run
    has at least ``least`` words and two full periods; its period is the smallest, and no word next to it continues it.
    """
    factors = list(basic_factors(words, owner))
    pairs = [proposed(following, 2**k) for k, (_, following) in enumerate(factors)]
    if not pairs:
        return np.zeros((0, 3), np.int64)
    start, period = (np.concatenate(p) for p in zip(*pairs))
    stop = start.copy()
    for k in reversed(range(len(factors))):  # what two places have in common is shorter than the longest names twice
        names, size = factors[k][0], 2**k
        there = np.flatnonzero(stop + period < len(words))
        name = names[stop[there]]
        stop[there[(name >= 0) & (name == names[(stop + period)[there]])]] += size
        there = np.flatnonzero(start >= size)
        name = names[start[there] - size]
        start[there[(name >= 0) & (name == names[(start + period)[there] - size])]] -= size
    length = stop + period - start
    runs = np.unique(np.stack([start, length, period], axis=1)[length >= np.maximum(least, 2 * period)], axis=0)
    smallest = np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            split = pc.ascii_split_whitespace(texts)
            owner, words = pc.list_parent_indices(split), split.flatten()
            some = pc.not_equal(words, "")
            owner, words = owner.filter(some).to_numpy().astype(np.int64), words.filter(some)
            coded = words.dictionary_encode().indices.to_numpy()
            runs = find_runs(coded, owner, least)
            begins = np.searchsorted(owner, np.arange(len(texts) + 1))

            of = owner[runs[:, 0]]
            parts = [runs[:, 0] - begins[of], runs[:, 1], runs[:, 2]]
            found = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32), found)

            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(repeats[:-1]) == 0
            ends = np.append(0, np.cumsum(kept))[begins].astype(np.int32)
            left = pc.binary_join(pa.ListArray.from_arrays(ends, words.filter(pa.array(kept))), " ")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), lists, left], ["doc_id", "runs", "text"])


def without_repetitions(docs: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of each text, and its words without their repetitions.

    One row per document: ``doc_id``; ``runs``, each with ``start`` (the number of its first word, from 0), ``length`` and
    ``period`` in words, by start, then period; and ``text``, the words that remain, joined by one space. A run is a stretch of
    at least ``least`` words and two periods in which words one period apart are equal. Its smallest period counts, and it
    reaches as far as it can. Of each run the first period stays, unless another run repeats it.

    Words stand between ASCII white space. A null text counts as empty; an empty one has no runs. Repeated rows are treated
    alike, other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_collapse, least=least), "doc_id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one (the first of equal length), and digests of all runs and of the text left."""
    found = without_repetitions(docs)
    longest = F.try_element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), *(r[c].alias(c) for c in ("start", "period", "length"))))), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    exponent = F.expr("longest.length * 1000 div longest.period").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period", exponent, "runs_sha256", "collapsed_sha256")
