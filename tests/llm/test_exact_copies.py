"""Exact copies against a dictionary of normalised texts, on rows made up for the tests."""

import hashlib
import re
from collections import defaultdict

import pytest

from edgeline.llm.exact_copies import chunk_recipes, exact_copies, exact_copy_groups


def check(rows, documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    assert len(rows) == len(documents)
    for r in rows:
        ids = groups[r.text_sha256]
        keep = min((i for i in ids if i is not None), default=None)
        assert r.doc_id in ids and (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)


@pytest.mark.parametrize("mean", [16, 2048])
def test_groups(spark, mean):
    long = "a long passage of many words " * 5000
    texts = ["a b", "a  b", "a\n\tb", " a b", "a b ", None, "", " ", long, long + "x", "y" + long, long, "é b", "é b"]
    rows = [*enumerate(texts), (None, "a b"), (None, "only"), (3, " a b")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, keep_id string")
    check(exact_copies(df, mean).collect(), rows)
    assert exact_copies(df.limit(0)).count() == 0


def test_identifiers_are_verified_where_short_ones_collide(spark):
    df = spark.createDataFrame([(i, f"text number {i % 300}") for i in range(600)], "doc_id long, text string")
    rows = chunk_recipes(df, id_bytes=1).collect()
    assert len(rows) == 600 and len({tuple(map(bytes, r.recipe)) for r in rows}) == 300


def test_query(spark, sf001):
    check(exact_copy_groups(spark, sf001).collect(), [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()])
