"""Packing against the tokenizers library and the rules that sequences obey."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from skyledger.llm import packing, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def definition():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def library_ids(texts):
    return [e.ids + [2] for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def test_encoder_equals_the_library(monkeypatch):
    draw = random.Random(1)
    signs = "aB éÉŉÿŸªµ÷Łż'sT1\n\t\x1c\x1f\x85\xa0 　 ßΣς日本́İ<|endoftext|>.,  "
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 40))) for _ in range(2000)]
    texts += ["", " ", "<|endoftext|> a<|startoftext|>b", "don't we'LL", "e ́", "x" * 5000, "ΟΔΟΣ ΟΔΟΣ."]
    monkeypatch.setattr(packing, "REMEMBERED", 2000)
    encoder = packing.Encoder(definition())
    for text, ids in zip(texts, library_ids(texts)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids[:-1], repr(text)


def test_fullest_equals_brute_force():
    draw = random.Random(2)
    for _ in range(200):
        pieces = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        counts = {k: pieces.count(k) for k in pieces}
        capacity = draw.randint(1, 60)
        got = packing.fullest(counts, capacity)
        assert all(n <= counts[k] for k, n in got.items())
        best = max(s for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n)
                   if (s := sum(c)) <= capacity)
        assert sum(k * n for k, n in got.items()) == best


def check(rows, texts, length):
    """Sequences are full but for powers of two, and pieces make up the documents."""
    whole = dict(enumerate(library_ids(texts)))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == whole[key]
        assert {r.doc_tokens for r in own} == {len(whole[key])}
    assert pieces.keys() == whole.keys()
    for parts in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == length or ends[-1] < length and ends[-1].bit_count() == 1
    return sequences


def test_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "RESERVE", 500)
    draw = random.Random(3)
    texts = [" ".join(draw.choices("alpha beta gamma delta".split(), k=draw.choice([0, 3, 17, 17, 300])))
             for _ in range(300)] + [None, "", "word " * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sequences = check(packing.pack(df, definition(), 2, length=64).collect(), [t or "" for t in texts], 64)
    assert sum(sum(n for _, n in s) < 64 for s in sequences.values()) <= 3 * 6


def test_equal_documents_and_no_rows(spark):
    rows = [(7, "one two three", 1, 2)] * 5 + [(None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key int, length int")
    got = packing.pack(df, definition(), 2).collect()
    assert sum(r.length for r in got) == 5 * 4 + 1
    assert packing.pack(df.limit(0), definition(), 2).collect() == []


def test_query_checksums(spark, sf0001):
    got = queries.packed_sequences(spark, sf0001)
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, sf0001).collect()}
    ids = dict(zip(texts, library_ids(list(texts.values()))))
    rows = got.collect()
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        own = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(own.tobytes()) == r.ids_crc32
