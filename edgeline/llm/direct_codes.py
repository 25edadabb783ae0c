"""Token files with random access: directly addressable codes.

Each id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk of every id, level 1 the second chunk
of those ids that need one, and so on. A bitmap beside each level marks the ids that go on, and a directory with the
number of marks before each block of 512 leads to an id's chunk on the next level. So any id, or any document, can be
read without decoding what stands before it.

A file is a row of segments. Each has a header (magic, number of bytes after the magic, number of documents, number of ids),
the documents' ids, a bitmap of those that have one, where each document's ids begin, and the levels. Numbers are little-endian.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import stored, text_slices, whole_text
from edgeline.llm.tokens import word_encoder
from edgeline.sources.tables import fresh_path, table

MAGIC = b"DACTOKS1"
HEADER = struct.Struct("<qqqq")  # bytes after the magic, place of the segment among all, documents, ids
BLOCK = 512


def encode_levels(ids: np.ndarray) -> bytes:
    """The levels of an array of unsigned 32-bit ids."""
    parts = []
    while True:
        rest = ids >> 8
        more = rest > 0
        marks = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype="<u4") if len(more) else np.zeros(0, "<u4")
        before = np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype("<u4") if len(more) else blocks
        parts += [(ids & 0xFF).astype(np.uint8).tobytes(), marks.tobytes(), before.tobytes()]
        if not more.any():
            return b"".join(parts)
        ids = rest[more]


class Codes:
    """Random access to the ids of one segment's levels."""

    def __init__(self, data: bytes, at: int, n: int):
        self.levels = []
        while True:
            chunks = np.frombuffer(data, np.uint8, n, at)
            marks = np.frombuffer(data, np.uint8, -(-n // 8), at + n)
            before = np.frombuffer(data, "<u4", -(-n // BLOCK), at + n + len(marks))
            at += n + len(marks) + 4 * len(before)
            self.levels.append((chunks, marks, before))
            if not marks.any():
                return
            n = int(before[-1]) + int(np.unpackbits(marks[(len(before) - 1) * BLOCK // 8 :]).sum())

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for shift, (chunks, marks, before) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * shift
            if not marks[i // 8] >> i % 8 & 1:
                break
            i = self._rank(marks, before, i)
        return value

    @staticmethod
    def _rank(marks: np.ndarray, before: np.ndarray, i: int) -> int:
        """Number of marks before place ``i``."""
        block = i // BLOCK
        bits = np.unpackbits(marks[block * BLOCK // 8 : i // 8 + 1], bitorder="little")
        return int(before[block]) + int(bits[: i - block * BLOCK].sum())

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        ids = np.zeros(stop - start, "<u4")
        places = np.arange(stop - start)
        for shift, (chunks, marks, before) in enumerate(self.levels):
            if start == stop:
                break
            ids[places] |= chunks[start:stop].astype("<u4") << np.uint32(8 * shift)
            more = np.unpackbits(marks[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start] > 0
            if not more.any():
                break
            places = places[more]
            start = self._rank(marks, before, start)
            stop = start + len(places)
        return ids


def encode_segment(place: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    starts = np.cumsum([0, *map(len, ids)], dtype="<i8")
    known = np.packbits([d is not None for d in doc_ids], bitorder="little")
    body = np.array([d or 0 for d in doc_ids], "<i8").tobytes() + starts.tobytes() + known.tobytes() + encode_levels(np.concatenate(ids))
    return MAGIC + HEADER.pack(HEADER.size + len(body), place, len(doc_ids), int(starts[-1])) + body


class Segment:
    """One segment of a token file: ``doc_ids``, where each document ``starts``, and the ``codes`` of all ids."""

    def __init__(self, data: bytes, at: int):
        self.size, self.place, n, total = HEADER.unpack_from(data, at + len(MAGIC))
        at += len(MAGIC) + HEADER.size
        known = np.unpackbits(np.frombuffer(data, np.uint8, -(-n // 8), at + 16 * n + 8), bitorder="little")
        self.doc_ids = [d if k else None for d, k in zip(np.frombuffer(data, "<i8", n, at).tolist(), known)]
        self.starts = np.frombuffer(data, "<i8", n + 1, at + 8 * n)
        self.codes = Codes(data, at + 16 * n + 8 + -(-n // 8), total)

    def document(self, i: int) -> np.ndarray:
        return self.codes.read(int(self.starts[i]), int(self.starts[i + 1]))


def segments(data: bytes) -> Iterator[Segment]:
    """All segments of a file; a line end stands after each."""
    at = 0
    while at < len(data):
        if data[at : at + len(MAGIC)] != MAGIC:
            raise ValueError(f"no token segment at byte {at}")
        yield (segment := Segment(data, at))
        at += len(MAGIC) + segment.size + 1


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, place = word_encoder(tokenizer), TaskContext.get().partitionId() << 32
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for first, texts in text_slices(batch.column(1), 8_000_000):
            ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([pa.array([encode_segment(place, doc_ids[first : first + len(ids)], ids)], pa.binary())], ["segment"])
            place += 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of every document, each with ``end_id`` after them, as token files in ascending order of ``doc_id``.

    Documents without a ``doc_id`` come first; a null text is empty. An empty table writes no segment.
    """
    pairs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    ordered = pairs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), "segment binary")
    encoded.select(F.col("segment").cast("string").alias("value")).write.text(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            for s in segments(content.as_py()):
                n = len(s.doc_ids)
                columns = [pa.array([s.place] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(s.doc_ids, pa.int64()), pa.array(s.starts[:-1]), pa.array([s.document(i).tobytes() for i in range(n)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "row", "doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: ``segment`` and ``row`` order them, ``start`` counts ids in the segment."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_decode, "segment long, row long, doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back: place, size and checksum of their ids."""
    path = fresh_path(spark, "corpus", "tokens")
    write_token_files(table(spark, tables_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    index = stored(read_token_files(spark, path).select("segment", "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")), "token_index")
    sizes = index.groupBy("segment").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("segment")  # a row for some MB of text
    before = spark.createDataFrame(list(zip(sizes.segment.tolist(), (sizes.n.cumsum() - sizes.n).tolist())), "segment long, before long")
    return index.join(before, "segment").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
