"""Fingerprints against plain Python on rows made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from edgeline.llm.fingerprints import document_fingerprints, edited_fingerprints, likeness, merged, sketch


def check(rows, texts):
    """``texts``: text by id."""
    order = sorted(texts, reverse=True)
    by_text = {}
    for r in rows:
        text, other = texts[r.doc_id], texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        n = len(text) // 3
        edited = text[: len(text) - n] + other[:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert by_text.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    return rows


def test_odd_rows(spark):
    texts = {1: "", 2: "é🙂 one two three four five six", 5: " \n ", 7: "word " * 30_000, 8: "same text here", 9: "same text here", 10: "ab", 12: "x" * 1000}
    rows = [(i, t or None, "clash", 1) for i, t in texts.items()] + [(9, texts[9], "clash", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n int")
    got = check(edited_fingerprints(df).collect(), texts)
    assert len(got) == len(rows)
    assert [r.near_next for r in got if r.doc_id == 9] == [1.0, 1.0]
    assert edited_fingerprints(df.limit(0)).count() == 0
    assert edited_fingerprints(spark.createDataFrame([(None, "a b c"), (None, None), (3, "d")], "doc_id long, text string")).count() == 3


def test_likeness_estimates_containment(spark):
    pick = random.Random(4)
    words = [f"w{pick.random()}" for _ in range(20_000)]
    pairs = [(" ".join(words[:a]), " ".join(words[b:c])) for a, b, c in [(20_000, 5000, 9000), (4000, 2000, 6000), (300, 150, 450), (40, 20, 60), (900, 1000, 2000)]]
    df = spark.createDataFrame(pairs, "a string, b string").select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    got = [r[0] for r in df.select(likeness(F.col("a"), F.col("b"))).collect()]
    for value, want in zip(got, [1, 0.5, 0.5, 0.45, 0]):
        assert abs(value - want) < 0.25
    whole = df.select(likeness(merged(F.col("a"), F.col("b")), F.col("b"))).collect()
    assert all(r[0] == 1 for r in whole)


def test_query(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = check(document_fingerprints(spark, sf001).collect(), texts)
    assert len(rows) == len(texts)
    assert sum(r.near_edited > r.near_next for r in rows) > 0.9 * len(rows)
