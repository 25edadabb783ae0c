"""Similar texts against a comparison of all pairs, on texts made up for the tests."""

import random

import pytest

from edgeline.llm import shingle_join
from edgeline.llm.shingle_join import similar_documents, similar_texts


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts, similarity):
    """Size of each set, and the smallest id connected with each id."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)

    def top(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    done = set()
    for some in holders.values():
        for i, a in enumerate(some):
            for b in some[:i]:
                if (a, b) not in done and top(a) != top(b) and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b]):
                    low, high = sorted((top(a), top(b)))
                    root[high] = low
                done.add((a, b))
    return {i: (len(sets[i]), top(i)) for i in texts}


def made_up(seed):
    """Families of near copies, some around the threshold, and texts that share a common passage."""
    pick = random.Random(seed)
    word = lambda: f"W{pick.randrange(10**6)}"
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t", "One two", "one TWO", "é É", "É É", "short", "a b c d e", "a b c d e f"]
    for _ in range(25):
        text = [word() for _ in range(pick.choice([6, 12, 40, 200]))] + passage * pick.choice([0, 0, 1, 1, 3])
        for _ in range(pick.choice([1, 2, 3, 12])):
            texts.append(pick.choice([" ", "\n"]).join(text))
            for _ in range(pick.randint(0, max(1, len(text) // 60))):
                text[pick.randrange(len(text))] = word()
            if pick.random() < 0.2:
                text = text + [word() for _ in range(len(text) // 6)]
    pick.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_no_link_is_missed(spark, similarity):
    texts = made_up(5)
    df = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id int, text string, digest string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(df, similarity=similarity).collect()}
    assert got == groups(texts, similarity)


def test_large_tiles_take_turns(spark, monkeypatch):
    """Tiles are dealt out in small parts, and sets outside the largest group lead in turn."""
    texts = {i: t for i, t in made_up(6).items()}
    whole = shingle_join.size_tiles
    monkeypatch.setattr(shingle_join, "size_tiles", lambda *a: whole(*a).selectExpr("tile", "set", "n", "home", "2 as together"))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(df).collect()} == groups(texts, 0.8)


def test_odd_rows(spark):
    rows = [(7, "a b"), (7, "a b"), (None, "A B"), (None, None), (None, "x"), (3, "a  b"), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_texts(df).collect()), key=str)
    assert got == sorted([(7, 1, 3), (7, 1, 3), (None, 1, 3), (None, 0, None), (None, 1, None), (3, 1, 3), (5, 0, 5), (6, 0, 6)], key=str)
    assert similar_texts(df.limit(0)).count() == 0


def test_query(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark, sf001).collect()} == groups(texts, 0.8)
