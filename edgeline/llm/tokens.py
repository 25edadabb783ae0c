"""Token ids of whole texts, as the ``tokenizers`` library gives them, at the cost of their distinct words.

The library spends nearly all its time on merging the letters of each word. Words never merge across white space, so
Arrow finds the distinct words of a batch, only new ones are merged, and NumPy puts the ids of the texts together.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space other than one space or line end between words, or the mark that stands for the start of a text.
UNEVEN_SPACE = r"[ \n][ \n]|[\t\x0b-\r\x00]|[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Letters of ASCII and Latin-1 after a space or none, then ASCII punctuation except apostrophes: two units that are merged apart.
PLAIN = re.compile(rb"( ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)?( ?[!-&(-/:-@[-`{-~]+)?")
#: How byte-level vocabularies write bytes: visible Latin-1 characters as themselves, the others from code 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = {b: b for b in VISIBLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}


def load_tokenizer(path: str):
    """The tokenizer of a JSON file, without the truncation and padding that the file may ask for."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed_ids(tokenizer, texts: list[str]) -> list[bytes]:
    """Per text its ids as little-endian unsigned 32-bit integers."""
    ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ends = np.cumsum([4 * len(x) for x in ids], dtype=np.int64).tolist()
    data = np.fromiter(chain.from_iterable(ids), dtype="<u4").tobytes()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def gathered(pool: list[bytes], chosen: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ids of texts whose words are ``pool[i]`` for the ``i`` of ``chosen``; ``ends`` tells where each text's words end."""
    sizes = np.fromiter(map(len, pool), np.int64, len(pool)) // 4
    ids, begins, n = np.frombuffer(b"".join(pool), "<u4"), np.cumsum(sizes) - sizes, sizes[chosen]
    upto = np.concatenate([[0], np.cumsum(n)])
    ids = ids[np.repeat(begins[chosen] - upto[:-1], n) + np.arange(upto[-1])]
    return np.split(ids, upto[ends[:-1]])


class WordEncoder:
    """Encodes texts by their words, holding the ids of at most ``limit`` words.

    Two kinds of tokenizer are known by trial: those that drop white space and those that put a space before its word.
    For any other kind, and for the second kind where white space is uneven, the library gets whole texts.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        self.tokenizer = load_tokenizer(path)
        self.limit = limit
        self.known: dict[str, bytes] = {}
        pair, first, second, spaced = packed_ids(self.tokenizer, ["one two", "one", "two", " two"])
        self.drops_space = pair == first + second
        self.keeps_space = not self.drops_space and pair == first + spaced
        self.lower = False
        trial = ["Straße,", " ÉTÉ", "one", "++", " Two...", "$"] if self.keeps_space else ["Straße,", "ÉTÉ", "one", "++"]
        for self.lower in (False, True):
            self.plain = True
            if self.merge(trial) == packed_ids(self.tokenizer, trial):
                return
        self.plain = False

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of words. Plain ones go straight to the merging of letters, the others through the whole library."""
        if not self.plain:
            return packed_ids(self.tokenizer, words)
        units: dict[bytes | None, bytes] = {None: b""}
        tokenize = self.tokenizer.model.tokenize
        found: list[bytes | None] = []
        for word in words:
            if not (match := PLAIN.fullmatch((word.lower() if self.lower else word).encode())):
                found.append(None)
                continue
            first, second = match.groups()
            for unit in (first, second):
                if unit not in units:
                    units[unit] = array("I", [t.id for t in tokenize(unit.decode("latin-1").translate(LETTERS))]).tobytes()
            found.append(units[first] + units[second])
        rest = iter(packed_ids(self.tokenizer, [w for w, x in zip(words, found) if x is None]))
        return [next(rest) if x is None else x for x in found]

    def lookup(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, words
        self.known.update(zip(new, self.merge(new)))
        return list(map(self.known.__getitem__, words))

    def words(self, texts: pa.Array) -> pa.Array:
        """The words of each text, such that their ids make up those of the text."""
        if self.drops_space:
            return pc.ascii_split_whitespace(texts)
        even = pc.invert(pc.match_substring_regex(texts, UNEVEN_SPACE)) if self.keeps_space else pa.array([False] * len(texts))
        marked = pc.binary_join_element_wise(pa.scalar("\0"), pc.replace_substring(texts, "\n", " \n"), "")
        parts = pc.split_pattern(pc.if_else(even, marked, ""), " ")
        if pc.all(even).as_py() is not False:
            return parts
        whole = pc.binary_join_element_wise(pa.scalar("\0"), texts, "")
        return pa.array([p if e else [w] for p, e, w in zip(parts.to_pylist(), even.to_pylist(), whole.to_pylist())], pa.list_(pa.string()))

    def spelled(self, words: list[str]) -> list[str]:
        """Words as they stand in the text, with the space before them where the tokenizer reads it."""
        return words if self.drops_space else [w[1:] if w[:1] == "\0" else w if w[:1] == "\n" else " " + w for w in words]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text its ids as unsigned 32-bit integers."""
        words = self.words(texts)
        coded = words.flatten().dictionary_encode()
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
        return gathered(self.lookup(self.spelled(coded.dictionary.to_pylist())), coded.indices.to_numpy(), ends)


@cache
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder, so that the tasks it runs one after the other share what it has learnt."""
    return WordEncoder(path)
