"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeline.sources.tables import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: what follows reads fixed rows, whatever executors are lost.
    """
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text as stored, a null one as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_slices(column: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """A string column in slices of about ``size`` bytes, with the row each starts at; nulls become empty texts."""
    column = pc.fill_null(column, "")
    upto = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(upto, size + (upto[start - 1] if start else 0))) + 1
        yield start, column[start:stop]
        start = stop


def hashed_slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``text_slices`` for hashing words, which takes about 50 bytes of memory for each byte of text."""
    return text_slices(column, 1_000_000)


def as_bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


#: A word's hash is a polynomial of one random value for each of its bytes, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, where each word between ASCII white space begins and stops, and for each text where its words end."""
    texts = texts.cast(pa.large_binary())
    upto = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[upto[0] : upto[-1]] if data else np.zeros(0, np.uint8)
    upto = upto - upto[0]
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    cut = np.zeros(len(data) + 1, bool)  # where one text ends and the next begins
    cut[upto] = True
    begins = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    stops = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return data, begins, stops, np.searchsorted(begins, upto[1:])


def bytes_hashes(data: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of ``data``."""
    size = 1 << len(data).bit_length()
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * _powers(BASE, size)[: len(data)])])
    return mixed((total[stops] - total[begins]) * _powers(pow(BASE, -1, 2**64), size)[begins])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words between ASCII white space, and for each text where its words end."""
    data, begins, stops, ends = word_places(texts)
    return bytes_hashes(data, begins, stops), ends


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers, itself a power of two, of ``base`` modulo 2**64."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 2**64))])
    return powers


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit integers spread evenly over their range."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words and the text each is from. A shorter text has one run of all its words."""
    hashes, ends = word_hashes(texts)
    begins = np.concatenate([[0], ends[:-1]])
    sizes = np.maximum(ends - begins - length + 1, (ends > begins).astype(np.int64))
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = begins[owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    total = np.zeros(len(owner), np.uint64)
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    for i in range(length):
        total = mixed(total * np.uint64(3) + np.where(at + i < ends[owner], padded[at + i], np.uint64(i)))
    return total, owner
