"""Packing of tokenised documents into full training sequences by minimum bin slack."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import text_slices, whole_text
from edgeline.llm.tokens import word_encoder
from edgeline.sources.tables import table

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window closest to ``capacity``.

    The longest piece is always taken, so that none is left to the end. A bitset holds the sums that the others
    reach, lengths in groups of 1, 2, 4... pieces; going back through it tells the counts. ``counts`` isn't empty
    and has no length beyond ``capacity``.
    """
    lengths = sorted(counts, reverse=True)
    used = {lengths[0]: 1}
    room = capacity - lengths[0]
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        left, group = counts[length] - (length == lengths[0]), 1
        while left and length <= room and not reached >> room & 1:
            taken = min(group, left)
            steps.append((length, taken, reached))
            reached |= reached << length * taken & mask
            left, group = left - taken, group * 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + taken
            total -= length * taken
    return used


class Packer:
    """Holds the pieces of one task that aren't in a sequence yet. A piece: document, start, ids, document's ids."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Full windows of a long document become sequences of their own; its rest waits."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._sequence([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:], len(ids)))

    def _wait(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]), []).append(piece)
        self.tokens += len(piece[2])

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def _sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def fill(self, window: int) -> None:
        """Make one sequence of exactly ``window`` ids; what the best choice leaves free is cut from another piece."""
        counts = {n: len(p) for n, p in self.waiting.items() if n <= window}
        chosen = [self._take(n) for n, k in (best_fill(counts, window) if counts else {}).items() for _ in range(k)]
        if room := window - sum(len(p[2]) for p in chosen):
            doc_id, start, ids, doc_tokens = self._take(max(self.waiting))
            chosen.append((doc_id, start, ids[:room], doc_tokens))
            self._wait((doc_id, start + room, ids[room:], doc_tokens))
        self._sequence(chosen)

    def flush(self, keep: int) -> list[tuple]:
        """Sequences made so far, once no more than ``keep`` ids wait; with 0, the last ones get sizes of powers of two."""
        while self.tokens > max(keep, self.capacity - 1):
            self.fill(self.capacity)
        while self.tokens and not keep:
            self.fill(1 << self.tokens.bit_length() - 1)
        rows, self.rows = self.rows, []
        return rows


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int, pool: int) -> Iterator[pa.RecordBatch]:
    encoder, packer = word_encoder(tokenizer), Packer(capacity, TaskContext.get().partitionId() << 33)
    names = [x.split()[0] for x in PIECES.split(", ")]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]

    def rows(keep: int) -> Iterator[pa.RecordBatch]:
        if made := packer.flush(keep):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)

    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for first, texts in text_slices(batch.column(1)):
            for doc_id, ids in zip(doc_ids[first:], encoder.encode(texts)):
                packer.add(doc_id, np.append(ids, np.uint32(end_id)))
            yield from rows(pool)
    yield from rows(0)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, pool: int = 1_000_000) -> DataFrame:
    """Tokenise every document and cut and pack all ids into sequences of ``capacity`` ids.

    One row per piece: its document, its ``start`` there, its ids (little-endian unsigned 32-bit), its
    ``sequence_id`` and its ``offset`` in that sequence. Each task packs its own documents from a pool of about
    ``pool`` waiting ids, so nothing is shuffled, and no sequence needs padding: the last few of a task have sizes
    of powers of two. ``capacity`` must be such a power.

    A null or empty text is a document of the end id alone; a null ``doc_id`` stays null; repeated rows are
    documents of their own; an empty table gives no rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    pairs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return pairs.mapInArrow(partial(_pack, tokenizer=tokenizer, capacity=capacity, end_id=end_id, pool=pool), PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents with the checksum of their ids."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
