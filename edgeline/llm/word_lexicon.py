"""Encoding and decoding of whole texts with a word lexicon: a minimal acyclic transducer from words to token ids.

The frequent words of the corpus are compiled into an automaton that shares prefixes and suffixes. The numbers along a
word's path add up to its place in a table of ids. All words of a batch walk through the automaton at once. Words that
it lacks are merged by the tokenizer, so the ids are always the tokenizer's own.
"""

from __future__ import annotations

import hashlib
import mmap
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import text_slices, whole_text
from edgeline.llm.tokens import WordEncoder, word_encoder
from edgeline.sources.tables import table


def minimal_automaton(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The smallest acyclic automaton of sorted, distinct, non-empty ``words``.

    Arrays by transition, sorted by ``state << 8 | byte``: that key, the next state, and how many words come before
    those of the transition. The last array tells the final states. State 0 is the start.
    """
    register: dict[tuple, int] = {}
    states: list[tuple[bool, dict[int, int]]] = []

    def close(path: list[list], depth: int) -> None:
        """Replace the states below ``depth`` by equal ones that exist, or number them."""
        while len(path) > depth:
            byte, final, edges = path.pop()
            key = (final, *edges.items())
            if key not in register:
                register[key] = len(states)
                states.append((final, edges))
            path[-1][2][byte] = register[key]

    path: list[list] = [[0, False, {}]]
    last = b""
    for word in words:
        shared = len(os.path.commonprefix([word, last]))
        close(path, shared + 1)
        path += [[b, False, {}] for b in word[shared:]]
        path[-1][1] = True
        last = word
    close(path, 1)
    states.append((path[0][1], path[0][2]))

    counts = []  # words below each state; a state comes after all that it leads to
    for final, edges in states:
        counts.append(final + sum(counts[t] for t in edges.values()))
    top = len(states) - 1
    rows = []
    for s, (final, edges) in enumerate(states):
        before = int(final)
        for byte in sorted(edges):
            rows.append((top - s << 8 | byte, top - edges[byte], before))
            before += counts[edges[byte]]
    rows.sort()
    keys, nexts, befores = (np.array(c, "<u4") for c in zip(*rows)) if rows else [np.zeros(0, "<u4")] * 3
    return keys, nexts, befores, np.array([final for final, _ in reversed(states)], np.uint8)


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """Words with their packed ids as one block of bytes: sizes, the automaton's arrays, where ids begin, the ids."""
    words = sorted(entries)
    arrays = [*minimal_automaton(words), np.cumsum([0, *(len(entries[w]) for w in words)], dtype="<u4")]
    parts = [np.array([len(a) for a in arrays], "<u4"), *arrays[:3], arrays[4], arrays[3]]
    return b"".join(a.tobytes() for a in parts) + b"".join(entries[w] for w in words)


class Lexicon:
    """A compiled lexicon, mapped into memory from a temporary file of this machine that has no name any more."""

    def __init__(self, data: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n, _, _, states, starts = np.frombuffer(self.data, "<u4", 5).tolist()
        self.keys, self.next, self.before = (np.frombuffer(self.data, "<u4", n, 20 + 4 * n * i) for i in range(3))
        self.starts = np.frombuffer(self.data, "<u4", starts, 20 + 12 * n)
        self.final = np.frombuffer(self.data, np.uint8, states, 20 + 12 * n + 4 * starts)
        self.ids_at = 20 + 12 * n + 4 * starts + states

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The packed ids of each word, or None where the lexicon lacks it."""
        if not len(self.keys):
            return [None] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text, begins = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state, place = np.zeros(len(words), np.uint32), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(sizes > 0)
        found = np.zeros(len(words), bool)
        depth = 0
        while len(alive):
            key = state[alive] << np.uint32(8) | text[begins[alive] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[at] == key
            alive, at = alive[there], at[there]
            state[alive], depth = self.next[at], depth + 1
            place[alive] += self.before[at]
            ended = sizes[alive] == depth
            found[alive[ended]] = self.final[state[alive[ended]]] > 0
            alive = alive[~ended]
        place[~found] = 0
        a, b = (self.ids_at + self.starts[place].astype(np.int64)).tolist(), (self.ids_at + self.starts[place + 1].astype(np.int64)).tolist()
        return [self.data[i:j] if ok else None for ok, i, j in zip(found.tolist(), a, b)]


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    for batch in batches:
        for _, texts in text_slices(batch.column(0), 32_000_000):
            counts = encoder.words(texts).flatten().value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], ["word", "n"])


def build_lexicon(docs: DataFrame, tokenizer: str, size: int = 100_000, longest: int = 64) -> bytes:
    """Compile the ``size`` most frequent words of all documents, of at most ``longest`` bytes, with their ids."""
    counts = docs.select(whole_text().alias("text")).mapInArrow(partial(_count, tokenizer=tokenizer), "word string, n long")
    frequent = counts.where(F.octet_length("word").between(1, longest)).groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    encoder = word_encoder(tokenizer)
    words = encoder.spelled([r.word for r in frequent.select("word").toLocalIterator()])
    return compile_lexicon({w.encode(): ids for w, ids in zip(words, encoder.merge(words)) if w})


class LexiconEncoder(WordEncoder):
    """Encodes through the lexicon; only words that it lacks are merged, and those met last are kept."""

    def __init__(self, tokenizer: str, lexicon: bytes, limit: int = 1_000_000):
        super().__init__(tokenizer, limit)
        self.lexicon = Lexicon(lexicon)

    def lookup(self, words: list[str]) -> list[bytes]:
        ids = self.lexicon.find([w.encode() for w in words])
        rare = iter(super().lookup([w for w, x in zip(words, ids) if x is None]))
        return [next(rare) if x is None else x for x in ids]


@lru_cache(1)
def lexicon_encoder(tokenizer: str, lexicon) -> LexiconEncoder:
    """This process's encoder for a broadcast lexicon."""
    return LexiconEncoder(tokenizer, lexicon.value)


class Decoder:
    """Ids back to text, special tokens included."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.tokens = [t if (t := tokenizer.id_to_token(i)) is not None else "" for i in range(size)]

    def decode(self, ids: list[int]) -> str:
        """As the tokenizer's own ``decode``, which joins tokens by spaces where it has no decoder."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def _code(batches: Iterator[pa.RecordBatch], tokenizer: str, lexicon) -> Iterator[pa.RecordBatch]:
    encoder = lexicon_encoder(tokenizer, lexicon)
    decoder = Decoder(encoder.tokenizer)
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            packed = encoder.encode(texts)
            decoded = [decoder.decode(ids.tolist()) for ids in packed]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array([x.tobytes() for x in packed], pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])


def _digest(batches: Iterator[pa.RecordBatch], tokenizer: str, lexicon) -> Iterator[pa.RecordBatch]:
    numbers: list[str] = []
    for batch in _code(batches, tokenizer, lexicon):
        ids = [np.frombuffer(x.as_buffer(), "<u4") if x.is_valid else np.zeros(0, "<u4") for x in batch.column("ids")]
        top = max((int(x.max()) for x in ids if len(x)), default=0)
        numbers += map(str, range(len(numbers), top + 1))
        listed = [hashlib.sha256(" ".join(map(numbers.__getitem__, x.tolist())).encode()).hexdigest() for x in ids]
        texts = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("decoded")]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array(listed), pa.array(texts)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_and_decode(docs: DataFrame, tokenizer: str, size: int = 100_000, digests: bool = False) -> DataFrame:
    """Per document its ``ids`` (packed, little-endian unsigned 32-bit) and the text ``decoded`` from them.

    With ``digests``, the number of ids and the SHA-256 of both instead, made where the ids are. The lexicon has
    ``size`` words at most, which bounds what is broadcast. A null or empty text has no ids and decodes to the empty
    text; null and repeated ids stay as they are; an empty table gives no rows.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(build_lexicon(docs, tokenizer, size))
    pairs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    task, columns = (_digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string") if digests else (_code, "doc_id long, ids binary, decoded string")
    return pairs.mapInArrow(partial(task, tokenizer=tokenizer, lexicon=lexicon), columns)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_and_decode(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), digests=True)
