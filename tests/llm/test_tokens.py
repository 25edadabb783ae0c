"""Token jobs against the tokenizer library itself, on rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from edgeline.llm import direct_codes, packing, tokens, word_lexicon
from edgeline.sources.tables import fresh_path

WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
load_tokenizer = cache(tokens.load_tokenizer)
TEXTS = [
    "Plain words, and 1234 numbers: it's don't we'll!", "", None, "   ", "two  spaces   three\n\n\nlines\t\ttabs \n mixed",
    "café café ÀÉ ΟΔΟΣ ΣΑΣ İstanbul ß ǅ", "a  b  c 　 d \n  e\x1cf \x1d g\x85 h", "日本語のテキスト、长文本 한국어", "<|endoftext|> x<|startoftext|>y <|endoftext|>",
    "🙂🙃 emoji 👩‍👩‍👧 ́lead ́", "word " * 9000, "x" * 3000, "trailing  ", "\n", "same", "same", "THE END. the end.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, "second row of 3", None), (3, "second row of 3", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def packed(path, text):
    return np.array(load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, "<u4")


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_ids_by_words_are_the_librarys(path):
    texts = [t or "" for t in TEXTS]
    pick = random.Random(5)
    texts += ["".join(pick.choices(["a", "B", " ", " ", "\n", "\t", " ", "　", "'s", "12", ".", "é", "́", "\x1c"], k=30)) for _ in range(3000)]
    texts += ["".join(pick.choices(["The", "ÉTÉ", " ", " ", "\n", ",", ".", "'", "ß", "-", "9"], k=12)) for _ in range(3000)]
    encoder = tokens.WordEncoder(path, limit=500)
    got = [x.tobytes() for part in (texts[:50], texts[50:]) for x in encoder.encode(pa.array(part))]
    assert encoder.plain
    want = [np.array(x.ids, "<u4").tobytes() for x in load_tokenizer(path).encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, got, want) if a != b] == []


def test_best_fill_is_the_best_by_brute_force():
    pick = random.Random(3)
    for _ in range(300):
        lengths = [pick.randint(1, 40) for _ in range(pick.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        used = packing.best_fill(counts, 64)
        assert all(0 < k <= counts[n] for n, k in used.items())
        rest = sorted(lengths)[:-1]
        sums = {0}
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 64 - max(lengths)}
        assert sum(n * k for n, k in used.items()) == max(lengths) + max(sums)


def test_packing_holds_every_id_once_without_padding(docs):
    rows = packing.pack_documents(docs, WORD, capacity=256, pool=2000).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    for i, text in enumerate(TEXTS):
        if i != 3:
            want = packed(WORD, text).tobytes() + (2).to_bytes(4, "little")
            assert b"".join(x for _, x in sorted(documents[i, len(want) // 4])) == want
    assert sum(r.length for r in rows) == sum(len(packed(WORD, r.text)) + 1 for r in docs.collect())
    assert packing.pack_documents(docs.limit(0), WORD).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, WORD, capacity=100)


def test_direct_codes_round_trip_and_random_access():
    pick = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = (2 ** pick.uniform(0, 32, n)).astype("<u4")
        codes = direct_codes.Codes(direct_codes.encode_levels(ids), 0, n)
        assert codes.read(0, n).tolist() == ids.tolist()
        for i in pick.integers(0, n, 50 if n else 0).tolist():
            assert codes[i] == ids[i]
            assert codes.read(i, min(n, i + 700)).tolist() == ids[i : i + 700].tolist()


def test_token_files_hold_all_documents_in_order(spark, docs):
    path = fresh_path(spark, "tests")
    direct_codes.write_token_files(docs, path, BYTE)
    rows = direct_codes.read_token_files(spark, path).orderBy("segment", "row").collect()
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in docs.collect()], key=lambda d: -1 if d is None else d)
    got = defaultdict(list)
    for r in rows:
        got[r.doc_id].append(bytes(r.ids))
    for i, text in enumerate(TEXTS):
        assert packed(BYTE, text).tobytes() + (2).to_bytes(4, "little") in got[i]
    path = fresh_path(spark, "tests")
    direct_codes.write_token_files(docs.limit(0), path, BYTE)
    assert direct_codes.read_token_files(spark, path).count() == 0


def test_lexicon_knows_its_words_and_no_others():
    pick = random.Random(2)
    words = sorted({bytes(pick.choices(b"abcd\xff", k=pick.randint(1, 7))) for _ in range(3000)})
    known = {w: bytes([i % 250]) * 4 * (i % 3) for i, w in enumerate(words) if i % 2}
    lexicon = word_lexicon.Lexicon(word_lexicon.compile_lexicon(known))
    assert lexicon.find([*words, b"", b"zz"]) == [*(known.get(w) for w in words), None, None]
    assert word_lexicon.Lexicon(word_lexicon.compile_lexicon({})).find([b"a"]) == [None]


def test_automaton_is_minimal():
    *_, final = word_lexicon.minimal_automaton(sorted(a + b for a in (b"a", b"b", b"c") for b in (b"tion", b"tions")))
    assert len(final) == 7  # start, one state after the first letter, then t-i-o-n-s


@pytest.mark.parametrize("size", [5, 1000])
def test_round_trip_is_the_librarys(docs, size):
    tokenizer = load_tokenizer(WORD)
    rows = word_lexicon.encode_and_decode(docs, WORD, size).collect()
    digests = word_lexicon.encode_and_decode(docs, WORD, size, digests=True).collect()
    for r, d, doc in zip(rows, digests, docs.collect(), strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.doc_id, list(np.frombuffer(r.ids, "<u4")), r.decoded) == (doc.doc_id, ids, text)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)]
        assert tuple(d) == (doc.doc_id, len(ids), *sha)
    assert word_lexicon.encode_and_decode(docs.limit(0), WORD).count() == 0


def test_queries_agree_with_the_library(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    end = (2).to_bytes(4, "little")
    start = 0
    index = {r.doc_id: r for r in direct_codes.token_file_index(spark, sf001).collect()}
    for d in sorted(texts):
        ids = packed(BYTE, texts[d]).tobytes() + end
        assert tuple(index[d]) == (d, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    for r in packing.packed_sequences(spark, sf001).collect():
        ids = np.append(packed(WORD, texts[r.doc_id]), 2).astype("<u4")
        assert r.doc_tokens == len(ids) and zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
