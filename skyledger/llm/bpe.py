"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Instead of merging pairs one after the other, the encoder walks a word once.
For every prefix there is exactly one token that can end its encoding: the
one whose start is a prefix that ends in a *compatible* token.  An automaton
over the vocabulary finds all tokens that end at a byte; the first compatible
one is stored, and following the stored tokens backwards gives the ids.
Two tokens are compatible when merging their joint bytes leaves the boundary
between them intact.  Short words are not walked: their encoding is that of a
shorter prefix and one more token, and prefixes are remembered across words.

The tokenizer comes from a ``tokenizers`` JSON file with a byte-level BPE
model.  Its text is broadcast, so executors need no copy of the file.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import in_small_batches, packed, unpacked

# The split pattern of byte-level BPE tokenizers.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A cut into larger chunks, which only ever cuts where SPLIT cuts too: a Latin
# word, apart from the punctuation after it, or all that stands between spaces.
_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = " ?[A-Za-zÀ-ÖØ-öø-ÿ]++"
CHUNK = re.compile(f"{_LATIN}(?=[.,;:!?]*+(?:[{_S}]|\\Z))| ?[^{_S}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_CUT = re.compile(f"(?<=[^{_S}])(?= [^{_S}])")
PLAIN = re.compile(_LATIN)

# Chunks and prefixes remembered per process, the length from which none are,
# and characters encoded at a time.
REMEMBERED = 60_000
REPEATING = 32
ID_BYTES = 4
PIECE = 1 << 20
NEVER = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files:
    visible Latin-1 characters for themselves, the rest from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Memory(dict):
    """What ``find`` returns for short texts: those asked for lately, and, in
    ``older``, those before them."""

    def __init__(self, find: Callable[[str], object]):
        self.find, self.older = find, {}

    def __missing__(self, text: str):
        found = self.older.get(text)
        if found is None:
            found = self.find(text)
        if len(text) < REPEATING:
            if len(self) >= REMEMBERED:
                self.older = self.copy()
                self.clear()
            self[text] = found
        return found


class Codec:
    """Encodes texts to token ids and back for one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], _byte_letters()
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = (re.compile("(" + "|".join(
            re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")")
            if self.special else None)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {ids[a + b]: (ids[a], ids[b], r) for r, (a, b) in enumerate(merges)}
        self.bytes_of = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if token in self.special:
                continue
            raw = bytes(letters[c] for c in token)
            self.bytes_of[i] = raw
            if len(raw) == 1 or i in self.parts:
                self.automaton.add_word(raw.decode("latin-1"), (i, len(raw)))
        self.automaton.make_automaton()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.codes = [i.to_bytes(ID_BYTES, "little") for i in range(len(self.bytes_of))]
        self.compatible = lru_cache(1 << 16)(self._compatible)
        self.edge = lru_cache(1 << 17)(self._edge)
        self.token_of = {self.bytes_of[i].decode("latin-1"): i for i, _ in self.automaton.values()}
        self.chunks = Memory(self._chunk)
        self.prefixes = Memory(self._prefix)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one end of a token while it is merged together, from
        its outermost byte to itself, each with the rank of the merge that
        absorbs it."""
        out, until = [], NEVER
        while True:
            out.append((token, until))
            if token not in self.parts:
                return out[::-1]
            first, second, until = self.parts[token]
            token = second if side else first

    def _compatible(self, left: int, right: int) -> bool:
        """Follow both sides of the boundary through their merges; no merge
        across it may come first.  Equal merges happen from left to right, so
        on a tie the left side's own merge wins and the right side's loses."""
        lefts, rights = iter(self.edge(left, 1)), iter(self.edge(right, 0))
        (a, until_a), (b, until_b) = next(lefts), next(rights)
        while True:
            across = self.rank.get((a, b), NEVER)
            if across < until_a and across <= until_b:
                return False
            if until_a <= until_b:
                if until_a == NEVER:
                    return True
                a, until_a = next(lefts)
            else:
                b, until_b = next(rights)

    def word_ids(self, word: str) -> list[int]:
        """Token ids of one word: the last token of every prefix, then back."""
        raw = word.encode().decode("latin-1")
        last, compatible = [-1] * len(raw), self.compatible
        for end, (token, size) in self.automaton.iter(raw):
            if last[end] < 0 and (size > end or compatible(last[end - size], token)):
                last[end] = token
        out, at = [], len(raw) - 1
        while at >= 0:
            out.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return out[::-1]

    def _prefix(self, prefix: str) -> bytes:
        """Token ids of a short word's first bytes: those of what stands before
        its last token, then that token."""
        token_of, before, compatible = self.token_of.get, self.prefixes, self.compatible
        token = token_of(prefix)
        if token is not None:
            return self.codes[token]
        for start in range(1, len(prefix)):
            token = token_of(prefix[start:])
            if token is not None:
                ids = before[prefix[:start]]
                if compatible(int.from_bytes(ids[-ID_BYTES:], "little"), token):
                    return ids + self.codes[token]
        raise ValueError(f"no token ends {prefix!r}")

    def _word(self, word: str) -> bytes:
        if len(word) >= REPEATING:
            return array("I", self.word_ids(word)).tobytes()
        return self.prefixes[word if word.isascii() else word.encode().decode("latin-1")]

    def _chunk(self, chunk: str) -> bytes:
        if PLAIN.fullmatch(chunk):
            return self._word(chunk)
        return b"".join(map(self._word, SPLIT.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], dtype="<u4").tobytes())
                continue
            for piece in _pieces(part):
                out += map(self.chunks.__getitem__, CHUNK.findall(piece))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        tokens, numbers = self.bytes_of, np.frombuffer(ids, dtype="<u4")
        return b"".join(b"".join([tokens[i] for i in numbers[k:k + PIECE].tolist()])
                        for k in range(0, len(numbers), PIECE)).decode("utf-8", "replace")


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces, cut only where a word ends and a single space
    and the next word follow: there, tokens end too."""
    at = 0
    while len(text) - at > PIECE and (cut := _CUT.search(text, at + PIECE)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(1)
def codec(definition: str) -> Codec:
    """One codec for each process: later tasks go on with what it has learned."""
    return Codec(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the ids of the whole text as little-endian unsigned
    32-bit integers (binary).  NULL and empty texts have no ids.  Special
    tokens written out in a text get their own id."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(shared.value)
        for texts in batches:
            yield pd.Series([own.encode(t or "") for t in texts], dtype=object)

    return unpacked(packed(in_small_batches(docs), text=text).withColumn("token_ids", ids("text")), "token_ids")


def decode(docs: DataFrame, definition: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text of the ids in ``ids``; NULL counts as none."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(shared.value)
        for values in batches:
            yield pd.Series([own.decode(v or b"") for v in values], dtype=object)

    return unpacked(packed(in_small_batches(docs), ids=ids).withColumn("decoded", texts("ids")), "decoded")
