"""Near copies against all pairs, on texts made up for the tests."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from edgeline.llm import near_copies as steps
from edgeline.llm import shingle_join
from edgeline.llm.common import mixed
from edgeline.llm.near_copies import near_copies, near_copy_classes, signatures, without_near_copies


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(texts, similarity=0.8):
    """Smallest id connected with each id, by comparing all pairs."""
    root = {i: i for i in texts}
    sets = {i: shingles(t) for i, t in texts.items()}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and ((texts[a] or "") == (texts[b] or "") or sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9)]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return root


def varied(seed, families=12, most=14):
    pick = random.Random(seed)
    word = lambda: f"w{pick.randrange(10**6)}"
    texts = [None, "", "one two", "one two", "short", " \n"]
    for _ in range(families):
        text = [word() for _ in range(pick.randint(30, 300))]
        for _ in range(pick.randint(1, most)):
            texts.append(" ".join(text))
            for _ in range(pick.randint(0, 4)):
                text[pick.randrange(len(text))] = word()
    pick.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("together", [1000, 3])
def test_classes_match_all_pairs(spark, together):
    texts = varied(together)
    df = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, class_id string")
    rows = near_copies(df, together=together).collect()
    want = classes(texts)
    assert {r.doc_id: r.class_id for r in rows} == want and len(rows) == len(texts)
    assert all(r.class_size == list(want.values()).count(r.class_id) for r in rows)


def test_one_of_each_class_stays(spark):
    rows = [(1, "a b c", 9), (1, "a b c", 9), (2, "a b c", 8), (None, None, 1), (None, "", 2), (None, "x y", 3), (4, "x y", 4), (5, "z", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key int")
    got = without_near_copies(df).collect()
    assert sorted(str(r.text or "") for r in got) == ["", "a b c", "x y", "z"]
    assert [r.doc_id for r in got if r.text == "x y"] == [4] and tuple(got[0].__fields__) == ("doc_id", "text", "key")
    assert without_near_copies(df.limit(0)).count() == 0


def test_signatures_estimate_probability_jaccard():
    a = {i: 1 + i % 3 for i in range(60)}
    b = {i: 1 + i % 2 for i in range(20, 90)}
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys()) for i in a.keys() & b.keys())
    items = mixed(np.array([i + 1 for x in (a, b) for i, w in x.items() for _ in range(w)], np.uint64))  # hashes, as shingles are
    owner = np.repeat([0, 1], [sum(a.values()), sum(b.values())])
    one, two = signatures(items, owner, 2, 4000)
    assert abs((one == two).mean() - exact) < 0.04


def test_copies_that_repeat_a_passage_are_found(spark):
    pick = random.Random(5)
    texts = {}
    for i in range(100):
        words = [f"w{pick.randrange(10**6)}" for _ in range(440)]
        texts[2 * i] = " ".join(words)
        texts[2 * i + 1] = " ".join(words[:200] + words[160:200] * 20 + words[200:])
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies(df).collect()} == {i: i - i % 2 for i in texts}


def test_query(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id: r.class_id for r in near_copy_classes(spark, sf001).collect()} == classes(texts)


@pytest.mark.parametrize("step", [
    lambda rows: steps._sign(rows, words=5, bands=24, rows=5), lambda rows: steps._sets(rows, words=5), lambda rows: shingle_join._count(rows, words=5),
    lambda rows: shingle_join._sign(rows, words=5, similarity=0.8, counts=lambda: np.zeros(shingle_join.COUNTERS, np.int64)),
], ids=["signatures", "sets", "counts", "rare shingles"])
def test_many_texts_in_a_batch_take_little_memory(step):
    text = " ".join(f"w{i}" for i in range(300))
    n = 8_000_000 // len(text)
    ids, keys = pa.array(range(n)), pa.array([b"key"] * n)
    batch = pa.RecordBatch.from_arrays([ids, ids, keys, pa.array([f"{i} {text}" for i in range(n)])], ["doc_id", "row", "text_key", "text"])
    tracemalloc.start()
    for _ in step(iter([batch])):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 130e6
