"""Corpus queries and pipeline stages on whole tables, against plain Python."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from skyledger.llm import queries

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = {"en": "the old harbour was quiet and nobody of the town came down to watch with us that morning",
         "de": "der alte hafen war still und niemand aus dieser stadt kam an dem morgen zu uns herunter"}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table():
    """Invented documents: sentences in two languages, copies, made-up
    credentials, license lines, control characters and NULLs."""
    draw = random.Random(12)
    extra = ["password = 'hunter22'", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "Released under the MIT License.",
             "Apache License, Version 2.0", "CC BY-NC", " | <", "#*$ %", "\x1c\x00", "\n\n", "MIT license MIT"]
    texts = [None, "", " \t\n", "12 34", "<|endoftext|> a"]
    for _ in range(150):
        words = draw.choices(PROSE[draw.choice(["en", "de"])].split(), k=draw.randint(1, 60))
        for _ in range(draw.randint(0, 3)):
            words.insert(draw.randint(0, len(words)), draw.choice(extra))
        texts.append(draw.choice([" ", " ", "\n"]).join(words))
    texts += [t.replace(" ", "  ") for t in texts[10:40]] + texts[20:50]
    german = [t is not None and bool({"der", "hafen", "und", "zu", "uns"} & set(t.split())) for t in texts]
    return [(k, t, draw.choice([None, "de" if g else "en"]), draw.choice(["a", "a", "b", "c", None]), 0)
            for k, (t, g) in enumerate(zip(texts, german))]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(table(), SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in table()}


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests(spark, root, texts):
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = by_id(queries.token_digests(spark, root))
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        ids = other.encode(text, add_special_tokens=False).ids
        assert tuple(got[k]) == (k, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                                 sha(other.decode(ids, skip_special_tokens=False)))


def test_document_languages(spark, root, texts):
    got = by_id(queries.document_languages(spark, root))
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        assert got[k].held_out == (zlib.crc32(str(k).encode()) % 3 == 1) and 0 <= got[k].score <= 1
        assert (got[k].lang_pred == "und") == (not any(c.isalpha() for c in text))


def test_source_mix(spark, root, texts):
    got = by_id(queries.source_mix(spark, root))
    sources = {row[0]: row[3] for row in table()}
    sizes = {k: len(re.findall(WORD, t)) for k, t in texts.items()}
    held = Counter()
    for k, n in sizes.items():
        held[sources[k]] += n
    taken = Counter()
    for k, r in got.items():
        assert (r["size"], r.source_size) == (sizes[k], held[sources[k]]) and 0 <= r.taken <= 2 * sizes[k]
        taken[sources[k]] += r.taken
    goals = {sources[k]: r.target for k, r in got.items()}
    assert sum(goals.values()) == pytest.approx(1.5 * sum(held.values()))
    assert all(taken[s] == pytest.approx(goals[s], rel=0.05) for s in goals)
    assert got == by_id(queries.source_mix(spark, root))


def test_document_licenses(spark, root, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = by_id(queries.document_licenses(spark, root))
    for k, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        at = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        base = sorted({label for _, label in at})
        assert tuple(got[k])[:6] == (k, len(words), len(at), min(at)[0] if at else None,
                                     max(at)[0] if at else None, ",".join(base))
        assert set(base) <= set(got[k].labels.split(","))


def test_similar_documents(spark, root, texts):
    prints = {}
    for k, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root_of, before = {k: k for k in prints}, None
    while root_of != before:
        before = dict(root_of)
        for a, x in prints.items():
            root_of[a] = min(root_of[b] for b, y in prints.items() if (x ^ y).bit_count() <= 3)
    got = by_id(queries.similar_documents(spark, root))
    assert {k: tuple(r)[1:] for k, r in got.items()} == {k: (f"{x:016x}", root_of[k]) for k, x in prints.items()}


def test_document_quality(spark, root, texts):
    got = by_id(queries.document_quality(spark, root))
    for k, text in texts.items():
        words = re.findall(WORD, text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert tuple(got[k])[:7] == (k, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                     len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and got[k].kept)


def test_exact_copies(spark, root, texts):
    groups = {}
    for k, text in texts.items():
        groups.setdefault(re.sub(SPACE, "", text), []).append((-len(text), k))
    got = by_id(queries.exact_copies(spark, root))
    assert {k: tuple(r)[1:] for k, r in got.items()} == {
        k: (min(own)[1], len(own), k == min(own)[1], sha(text)) for text, own in groups.items() for _, k in own}


def test_document_secrets(spark, root, texts):
    assign = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    got = by_id(queries.document_secrets(spark, root))
    for k, text in texts.items():
        spans = {"assign": [m.span() for m in re.finditer(assign, text) if len(m[1]) >= 6],
                 "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]}
        listed = [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(
            (a, place, kind, b) for place, (kind, own) in enumerate(spans.items()) for a, b in own)]
        assert tuple(got[k])[:5] == (k, *map(len, spans.values()), sha(",".join(listed)))
        assert set(listed) <= set(got[k].spans.split(","))


def test_stages_keep_the_right_documents(spark, root, texts):
    docs = queries.documents(spark, root)
    known = corpus_pipeline.known_language(spark, docs, root)
    assert known.columns == docs.columns
    kept = {r.doc_id for r in known.collect()}
    # Only documents without a language go: no letters, or hardly a word.
    assert all(len(re.findall(WORD, texts[k])) < 4 for k in texts.keys() - kept)
    assert not any(k in kept for k in range(4))

    distinct = corpus_pipeline.distinct_texts(spark, docs, root)
    assert distinct.columns == docs.columns
    assert Counter(re.sub(SPACE, "", r.text or "") for r in distinct.collect()) == Counter(
        {re.sub(SPACE, "", t) for t in texts.values()})

    dissimilar = corpus_pipeline.dissimilar_texts(spark, docs, root)
    assert dissimilar.columns == docs.columns
    assert sorted(r.doc_id for r in dissimilar.collect()) == sorted(
        {r.component_id for r in queries.similar_documents(spark, root).collect()})

    mixed = corpus_pipeline.weighted_sources(spark, docs, root)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert max(Counter(r.doc_id for r in rows).values()) <= 2
    taken = Counter()
    for r in rows:
        taken[r.source] += len(re.findall(WORD, r.text or ""))
    sources = {row[0]: row[3] for row in table()}
    goals = {sources[r.doc_id]: r.target for r in queries.source_mix(spark, root).collect()}
    assert all(taken[s] == pytest.approx(goals[s], rel=0.05) for s in goals)


def test_pipeline(spark, root, texts, tmp_path):
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = corpus_pipeline.run(spark, root).collect()
    assert got and max(Counter(r.doc_id for r in got).values()) <= 2
    assert len({re.sub(SPACE, "", r.text) for r in got}) == len({r.doc_id for r in got})
    for r in got:
        ids = other.encode(r.text, add_special_tokens=False).ids
        assert r.text == texts[r.doc_id] and bytes(r.token_ids) == struct.pack(f"<{len(ids)}I", *ids)

    none = str(tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{none}/documents.parquet")
    assert corpus_pipeline.run(spark, none).collect() == []
