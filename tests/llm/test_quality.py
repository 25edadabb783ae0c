"""Held-out accuracy of the quality classifier, and odd rows."""

import os

from edgeline.llm.quality import document_quality, quality_scores


def test_held_out_accuracy(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = document_quality(spark, sf01).collect()
    right = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert len(rows) == 1000 and len(right) > 50 and sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    good, bad = "some plain words in a row", "BUY!! NOW!! ###"
    rows = [(i, good if i % 2 else bad, "clash") for i in range(40)] + [(None, None, "x"), (3, "", None), (50, "word " * 50_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(40)), (None, 1), (5, None), (999, 1)], "doc_id long, quality int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == len(rows) and all((r.score > 0.5) == (r.row.text == good) for r in got if r.row.doc_id in range(40) and r.row.text)
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_pipeline(spark, sf001):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, sf001).collect()
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert {r.doc_id for r in rows} < {r.doc_id for r in documents.collect()}
    assert len(rows) > 50 and all(len(r.ids) == 4 * r.length for r in rows)
