"""Periodic runs against a search of all periods, on texts made up for the tests."""

import hashlib
import random

import numpy as np

from edgeline.llm.periodic_runs import find_runs, run_summary, without_repetitions


def all_runs(words, least=12):
    """For each period, the stretches whose words equal those one period on."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def left(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    pick = random.Random(4)
    for i in range(300):
        words = []
        while len(words) < pick.choice([5, 30, 90]):
            part = [pick.choice("abcde"[: pick.randint(1, 5)]) for _ in range(pick.randint(1, 9))]
            words += part * pick.choice([1, 1, 2, 3, 6])
        yield words * pick.choice([1, 1, 1, 2, 3]) + words[: pick.randint(0, 4)]


def test_matches_search_of_all_periods():
    for least in (2, 12):
        many = list(texts())
        words = np.array([ord(w) for t in many for w in t])
        owner = np.repeat(np.arange(len(many)), [len(t) for t in many])
        begins = np.cumsum([0] + [len(t) for t in many]).tolist()
        want = [(begins[i] + s, n, q) for i, t in enumerate(many) for s, n, q in all_runs(t, least)]
        assert list(map(tuple, find_runs(words, owner, least).tolist())) == want


def test_long_texts():
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 30000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    none = np.zeros(200_000, np.int64)
    assert find_runs(none, none, 12).tolist() == [[0, 200_000, 1]]
    words = np.array([ord(c) for c in fibonacci[-1]])
    runs = find_runs(words, words * 0, 12)
    assert len(runs) > 5_000 and all((words[s : s + n - q] == words[s + q : s + n]).all() for s, n, q in runs[::97])


def test_documents(spark):
    rows = [(i, " ".join(t), 1) for i, t in enumerate(texts())]
    rows += [(900, None, 1), (901, "", 1), (902, " \n\t", 1), (None, "x " * 20, 1), (None, "x " * 20, 1), (903, "  é\x1c " * 9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = without_repetitions(df).collect()
    summary = run_summary(df).collect()
    assert len(got) == len(summary) == len(rows)
    for (i, text, _), r, s in zip(rows, got, summary):
        words = (text or "").encode().split()
        runs = all_runs(words)
        kept = b" ".join(w for j, w in enumerate(words) if not any(b + q <= j < b + n for b, n, q in runs))
        assert (r.doc_id, [tuple(x) for x in r.runs], r.text) == (i, runs, kept.decode())
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        assert (s.doc_id, s.n_runs, s.start, s.length, s.period) == (i, len(runs), *(best or (None,) * 3))
        assert s.exponent_milli == (best and best[1] * 1000 // best[2])
        assert s.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert s.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert run_summary(df.limit(0)).count() == 0
