"""Packing documents into training sequences of one length, without padding.

Each task tokenizes its documents and collects the pieces that are shorter than
a sequence.  For every sequence it finds those pieces whose lengths add up
closest to the sequence's length: a bit set holds all sums that can be reached,
one shift adds another piece, and going back through the sets tells which
pieces make up the best sum (minimum bin slack).  Only where no set of pieces
fits exactly is one more piece cut to fill the gap.  What remains at the end of
a task goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import in_small_batches, packed, text_or_empty

LENGTH = 4096
# Tokens that a task collects before it closes a sequence: a larger choice of
# pieces makes exact sums more likely.
RESERVE = 1 << 18
ID_BYTES = 4
# Characters of text whose ids a task remembers.
REMEMBERED = 8 << 20
# Signs that often follow a word.
SIGNS = ".,;:!?"
# The first character after the Latin letters of European languages.
BEYOND_LATIN = "\u0180"

COLUMNS = ("start long, length long, token_ids binary, doc_tokens long, "
           "sequence_id long, offset long")


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit integers, by the tokenizers library.

    ``definition`` is the content of a tokenizer file that puts texts in small
    letters and whose tokens never reach across white space or from letters to
    other signs.  So what stands between spaces is encoded by itself, and
    remembered here.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.held = self.tokenizer.model, 0
        # How the vocabulary writes the bytes of letters beyond ASCII.
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): spell(c)[0][0] for c in map(chr, range(128, ord(BEYOND_LATIN))) if c.isalpha()}
        self.codes = [i.to_bytes(ID_BYTES, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        # The library's own memory of words costs more than it saves beside this one.
        self.model._resize_cache(0)

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.lower().rstrip(SIGNS)
        if not word.isalpha() or max(word) >= BEYOND_LATIN:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            found = b"".join([self.codes[i] for i in ids])
        elif word == chunk:
            # A single word: the library need not look for others in it.
            found = b"".join([self.codes[token.id] for token in self.model.tokenize(word.translate(self.letters))])
        else:
            found = self[word] + self[chunk[len(word):]]
        self[chunk] = found
        self.held += len(chunk)
        return found

    def encode(self, text: str) -> bytes:
        ids = b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        return ids


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The same encoder, with what it remembers, for all tasks of a Python worker."""
    return Encoder(definition)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that together they come
    closest to ``capacity`` without exceeding it, from ``counts`` by length.
    Long pieces are preferred: short ones fill later gaps more easily."""
    sums, taken = [1], []
    within = (2 << capacity) - 1
    for length in sorted(counts, reverse=True):
        left, step = min(counts[length], capacity // length), 1
        while left and not sums[-1] >> capacity:
            step = min(step, left)
            taken.append((length, step))
            sums.append((sums[-1] | sums[-1] << length * step) & within)
            left, step = left - step, 2 * step
    total = sums.pop().bit_length() - 1
    picked: dict[int, int] = {}
    while taken:
        length, step = taken.pop()
        if not sums.pop() >> total & 1:
            picked[length] = picked.get(length, 0) + step
            total -= length * step
    return picked


class Pool:
    """Pieces of documents, (key, start, ids, tokens of the document), by length."""

    def __init__(self):
        self.pieces: dict[int, list[tuple]] = {}
        self.tokens = 0

    def add(self, key, start: int, ids: bytes, tokens: int) -> None:
        if ids:
            self.pieces.setdefault(len(ids) // ID_BYTES, []).append((key, start, ids, tokens))
            self.tokens += len(ids) // ID_BYTES

    def take(self, length: int) -> tuple:
        own = self.pieces[length]
        piece = own.pop()
        if not own:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def sequence(self, capacity: int) -> list[tuple]:
        """Pieces of ``capacity`` tokens together; the pool holds at least as many."""
        best = fullest({k: len(v) for k, v in self.pieces.items()}, capacity)
        chosen = [self.take(length) for length, n in best.items() for _ in range(n)]
        gap = capacity - sum(length * n for length, n in best.items())
        if gap:
            # Every other piece is longer than the gap, or the sum were not the best.
            key, start, ids, tokens = self.take(max(self.pieces))
            chosen.append((key, start, ids[:gap * ID_BYTES], tokens))
            self.add(key, start + gap, ids[gap * ID_BYTES:], tokens)
        return chosen


def pack(docs: DataFrame, definition: str, end_id: int, text: str = "text", key: str = "doc_id",
         length: int = LENGTH) -> DataFrame:
    """One row per piece: the document's ``key``, ``start`` (its tokens before
    the piece), ``length``, ``token_ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    Every document ends with ``end_id``, so a NULL or empty text has one token.
    Each token is in one piece.  Sequences have ``length`` tokens, and at the
    end of a task's rows also smaller powers of two; none has a gap.  Equal
    rows are packed one by one; without rows there are no sequences.  Which
    documents meet depends on how the table is divided into tasks, so
    store the result before using it more than once if that may change.
    """
    rows = packed(in_small_batches(docs), key=key, text=text_or_empty(text)).drop("row")
    last = end_id.to_bytes(ID_BYTES, "little")

    def rows_of(number: int, pieces: list[tuple]) -> Iterator[tuple]:
        at = 0
        for name, start, ids, tokens in pieces:
            size = len(ids) // ID_BYTES
            yield name, start, size, ids, tokens, number, at
            at += size

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, pool = _encoder(definition), Pool()
        number = TaskContext.get().partitionId() << 40
        full = length * ID_BYTES
        for batch in batches:
            out = []
            for name, content in zip(batch["key"], batch["text"]):
                ids = encoder.encode(content) + last
                tokens, whole = len(ids) // ID_BYTES, len(ids) // full * full
                for at in range(0, whole, full):
                    out += rows_of(number, [(name, at // ID_BYTES, ids[at:at + full], tokens)])
                    number += 1
                pool.add(name, whole // ID_BYTES, ids[whole:], tokens)
                while pool.tokens >= max(RESERVE, length):
                    out += rows_of(number, pool.sequence(length))
                    number += 1
            yield pd.DataFrame(out, columns=columns)
        while pool.tokens:
            size = length if pool.tokens >= length else 1 << pool.tokens.bit_length() - 1
            yield pd.DataFrame(list(rows_of(number, pool.sequence(size))), columns=columns)
            number += 1

    schema = f"key {rows.schema['key'].dataType.simpleString()}, {COLUMNS}"
    columns = [part.split()[0] for part in schema.split(", ")]
    return rows.mapInPandas(sequences, schema).withColumnRenamed("key", key)
