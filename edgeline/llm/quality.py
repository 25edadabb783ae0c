"""Quality scores of documents: random-indexing word vectors, pooled per document, and a small network trained on labels.

Every unit of text (a word, a run of punctuation, a mark for capitals or numbers) falls into one of a fixed number of
buckets, each with a sparse random index vector. A bucket's vector adds to its own the index vectors of all units that
stand beside its units anywhere in the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import mixed, text_slices, whole_text
from edgeline.llm.tokens import gathered
from edgeline.sources.tables import table

BUCKETS, SIZE = 8192, 32
WIDTH = SIZE + 2
UNITS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def index_vectors() -> np.ndarray:
    """A sparse vector for each bucket: two places, taken from the bucket's number, hold 1 or -1."""
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    for i in (1, 2):
        drawn = mixed(np.arange(BUCKETS, dtype=np.uint64) * np.uint64(2) + np.array(i, np.uint64)[None] * np.uint64(0x9E3779B97F4A7C15))
        vectors[np.arange(BUCKETS), drawn % np.uint64(SIZE)] += np.where(drawn >> np.uint64(63), 1, -1)
    return vectors


def _buckets(word: str) -> bytes:
    units = []
    for unit in UNITS.findall(word):
        units += ["<capitals>"] if len(unit) > 1 and unit.isupper() else []
        units.append("<number>" if unit.isdigit() else unit.lower())
    return np.array([xxhash.xxh3_64_intdigest(u) % BUCKETS for u in units], "<u4").tobytes()


def unit_buckets(texts: pa.Array) -> list[np.ndarray]:
    """The buckets of each text's units in order."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    return gathered(list(map(_buckets, coded.dictionary.to_pylist())), coded.indices.to_numpy(), ends)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the index vectors beside each bucket's units, over one task."""
    total, places = np.zeros(BUCKETS * SIZE), index_vectors()
    where = [np.argsort(-np.abs(places), axis=1, kind="stable")[:, i] for i in (0, 1)]
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            units = unit_buckets(texts)
            left = np.concatenate([u[:-1] for u in units]).astype(np.int64)
            right = np.concatenate([u[1:] for u in units]).astype(np.int64)
            for a, b in ((left, right), (right, left)):
                for at in where:
                    total += np.bincount(a * SIZE + at[b], places[b, at[b]], BUCKETS * SIZE)
    rows = total.reshape(BUCKETS, SIZE)
    some = np.flatnonzero(np.abs(rows).sum(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(list(rows[some]), pa.list_(pa.float64()))], ["bucket", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets, from the neighbours of every word of ``docs``. Their number is fixed."""
    sums = docs.select(whole_text().alias("text")).mapInArrow(_neighbours, "bucket long, sums array<double>")
    rows = sums.groupBy("bucket").agg(*(F.sum(F.col("sums")[i]).alias(str(i)) for i in range(SIZE))).toPandas()
    vectors = np.zeros((BUCKETS, SIZE))
    vectors[rows["bucket"]] = rows.drop(columns="bucket")
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(length, 1) + index_vectors()).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean vector, the share of units that repeat one just before them, and the logarithm of their number."""
    rows = np.zeros((len(texts), WIDTH))
    for row, u in zip(rows, unit_buckets(texts)):
        if len(u):
            row[:SIZE] = vectors[u].mean(axis=0)
            row[SIZE] = ((u[2:] == u[:-2]) | (u[2:] == u[1:-1])).sum() / len(u)
            row[SIZE + 1] = np.log1p(len(u))
    return rows


@dataclass
class Network:
    """Two layers: ``tanh(x A + a) B + b``, the result divided by ``temperature`` and turned into a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 600, rate: float = 0.01) -> Network:
    """Fit by Adam on nine tenths of the rows; the temperature is the one with the least log loss on the others."""
    draw = np.random.default_rng(17)
    aside = draw.random(len(y)) < 0.1
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(())])
    inputs, want = ((x - net.mean) / net.scale)[~aside], y[~aside]
    first, second = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1):
        a, b, c, d = net.weights
        inner = np.tanh(inputs @ a + b)
        error = (1 / (1 + np.exp(-np.clip(inner @ c + d, -500, 500))) - want) / max(1, len(want))
        back = np.outer(error, c) * (1 - inner**2)
        slopes = [inputs.T @ back + 1e-4 * a, back.sum(axis=0), inner.T @ error + 1e-4 * c, error.sum()]
        first = [0.9 * m + 0.1 * g for m, g in zip(first, slopes)]
        second = [0.999 * v + 0.001 * g**2 for v, g in zip(second, slopes)]
        net.weights = [w - rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) for w, m, v in zip(net.weights, first, second)]
    if aside.any():
        logits = net.logits(x[aside])
        loss = lambda t: np.logaddexp(0, np.where(y[aside] == 1, -logits, logits) / t).mean()
        net.temperature = min(np.geomspace(0.8, 10, 60), key=loss)
    return net


def _pool(batches: Iterator[pa.RecordBatch], vectors) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(texts)), pa.array(list(pooled(texts, vectors.value)), pa.list_(pa.float64()))], ["label", "x"])


def _score(batches: Iterator[pa.RecordBatch], vectors, net: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            rest = [batch.column(i).slice(first, len(texts)) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(net.probability(pooled(texts, vectors.value)))], [*batch.schema.names[:-1], "score"])


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Score every document by how likely its text has label 1: rows (``row``, all columns of ``docs``; ``score``).

    Word vectors come from all of ``docs``. The network learns from at most ``sample`` rows of ``labels`` (``doc_id``,
    ``quality``), those whose ids have the smallest hashes. Labels that are null or lack their document are left out.
    A null or empty text is scored as one without words. Without labels, every score is 0.5.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(docs))
    known = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("of"), F.col("quality").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("of"), "of", "label").limit(sample)
    labelled = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(known), F.col("doc_id") == F.col("of")).select("label", "text")
    rows = labelled.mapInArrow(partial(_pool, vectors=vectors), "label double, x array<double>").toPandas().sort_values("label", kind="stable")
    x = np.array(rows["x"].tolist()).reshape(-1, WIDTH)
    order = np.lexsort(x.T) if len(x) else []
    net = train(x[order], rows["label"].to_numpy()[order]) if len(x) else Network(np.zeros(WIDTH), np.ones(WIDTH), [np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(())])
    whole = docs.select(F.struct("*").alias("row"), whole_text().alias("text"))
    schema = whole.select("row", F.lit(0.0).alias("score")).schema
    return whole.mapInArrow(partial(_score, vectors=vectors, net=net), schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. A third of the documents, told by a checksum of the id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    scored = quality_scores(docs, labels.where(~held_out)).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
