"""Recurring lines, on texts made up for the tests."""

import pyarrow as pa

from edgeline.llm.line_templates import _hash_lines, documents_without_boilerplate, without_recurring_lines
from edgeline.llm.near_copies import without_near_copies


def test_templates_with_fields_are_dropped_after_the_first(spark):
    own = ["alpha beta gamma", "delta", "", "the quick brown fox", "the quick red dog"]
    rows = [(i, f"{own[i]}\nPosted on day {i} at {i}:30 by user u{i}\n\nAll rights reserved.", i, "x") for i in range(5)]
    rows += [(9, None, 1, "x"), (10, "", 2, "x"), (None, "All rights reserved.", 3, "x"), (4, rows[4][1], 4, "x"), (11, "word " * 30_000, 5, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, template string")
    got = without_recurring_lines(df, documents=4, constant=0.5).collect()
    assert len(got) == len(rows) and got[0].__fields__ == df.columns
    texts = {(r.doc_id, r.text) for r in got}
    assert texts == {(0, rows[0][1]), *((i, f"{own[i]}\n") for i in range(1, 5)), (9, None), (10, ""), (None, ""), (11, rows[-1][1])}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)
    assert without_recurring_lines(df.limit(0)).count() == 0


def test_rare_or_mostly_variable_lines_stay(spark):
    rows = [(i, f"start of a line {chr(97 + i) * 3} {chr(97 + i) * 4} {chr(97 + i) * 5} {chr(97 + i) * 6} {chr(97 + i) * 7}") for i in range(8)] + [(20 + i, "twice here") for i in range(2)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_recurring_lines(df, documents=3).collect())) == sorted(rows)


def test_near_copies_count_once_and_stay_near_copies(spark):
    lines = [[f"w{chr(97 + i)}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(40)] for i in range(10)]
    rows = [(k, "\n".join(" ".join(["edited" + chr(97 + k) if (i, j) == (k % 10, 20) else w for j, w in enumerate(line)]) for i, line in enumerate(lines))) for k in range(20)]
    got = without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == rows
    assert [r.doc_id for r in without_near_copies(got).collect()] == [0]


def test_long_passages_of_two_documents_are_dropped_after_the_first(spark):
    text = lambda name, n: " ".join(f"{name}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n))
    long, short = text("p", 51), text("s", 50)
    own = {i: text(f"own{chr(97 + i)}", 300) for i in range(3)}
    rows = [(i, f"{own[i]}\n{long}\n{short}") for i in range(3)] + [(3, f"{own[0]} more\n{long}\n{short}")]
    rows += [(4, f"{text('copy', 90)} 7\n{text('two', 60)}"), (5, f"{text('copy', 90)} 8\n{text('two', 60)}"), (6, f"{text('x', 60)} 1"), (7, f"{text('x', 60)} 2 {text('y', 60)}")]
    got = dict(map(tuple, without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == dict(rows) | {i: f"{own[i]}\n{short}" for i in (1, 2)}


def test_exact_recurring_lines_of_the_documents(spark, sf001):
    before = {r.doc_id: r.text.split("\n") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    after = {r.doc_id: r.text.split("\n") for r in documents_without_boilerplate(spark, sf001).collect()}
    have = {}
    for lines in before.values():
        for line in {x for x in lines if x.strip()}:
            have[line] = have.get(line, 0) + 1
    for line, n in have.items():
        if n >= 10:
            assert sum(lines.count(line) for lines in after.values()) <= 1
    assert all(set(after[i]) <= {*before[i], ""} for i in before)


def test_lines_are_hashed_by_their_tokens():
    lines = ["on day 1 at 2:30", " on\tday  9 at noon4 ", "on day <*> at <*>", "on day 1 at night", "day on 1 at 2:30", "on day 1 at", "", " \v", "\u00a0", "on day 2 at 3 and on"]
    n = pa.array(range(len(lines)))
    [got] = _hash_lines(iter([pa.RecordBatch.from_arrays([n, n, n, n, pa.array(lines)], ["id", "hash", "at", "raw", "text"])]), depth=3, passage=5)
    rows = {r["at"]: r for r in got.to_pylist()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 8, 9]
    assert rows[0]["line"] == rows[1]["line"] == rows[2]["line"] and len({r["line"] for r in rows.values()}) == 6
    assert rows[0]["leaf"] == rows[3]["leaf"] and len({rows[i]["leaf"] for i in (0, 4, 5, 8, 9)}) == 5
    assert [i for i, r in rows.items() if r["passage"] is not None] == [9]
