"""Differences between sources against a plain restatement."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from skyledger.llm import queries, source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def small(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain(rows, least, most):
    places, texts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", TERM.findall(small(text or ""))
        groups[lang].add(source)
        places[lang, source].update(terms)
        texts[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = {t for t, n in texts[lang].items() if n >= least}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(places[lang, s]) for s in sources}
        every = shares(sum((places[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(every[t] - own[s][t], t.encode()) for t in kept
                     if places[lang, s][t] and own[s][t] > every[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, most)):
                out |= {(lang, s, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(sorted(items)[:limit], 1)}
    return out


def test_equals_a_plain_restatement(spark):
    draw = random.Random(1)
    words = ["a", "The", "the", "Über", "naïve", "日本語", "abcdefgh", "abcdefghi", "ABCDEFGHIJ", "x1y", "don't",
             "w" * 70 + "a", "w" * 70 + "b", "é", "zebra", " "]
    rows = [(None if draw.random() < 0.05 else "".join(
        draw.choice(words) + draw.choice([" ", "\n", "-", "_"]) for _ in range(draw.randint(0, 20))),
        draw.choice(["en", "de", None]), draw.choice(["s", "t", "ü", "", None])) for _ in range(400)]
    rows += [("only here", "fr", "s"), (None, "fr", "t"), ("word " * 30_000, "en", "s"), (None, None, None)]
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows],
                               "text string, lang string, source string, n int, term string, documents int")
    got = source_terms.divergence(df.repartition(3), least=30, most=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 30, 4)
    assert source_terms.divergence(df.limit(0)).collect() == []


def test_equal_words_share_a_number():
    draw = random.Random(2)
    words = ["".join(draw.choices("ab", k=draw.choice([1, 2, 8, 9, 16, 17, 64, 65, 80]))) for _ in range(500)] * 2
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    sizes = np.array([len(w) for w in words])
    run = source_terms.equal_words(data, np.cumsum(sizes) - sizes, sizes)
    assert len(set(zip(words, run.tolist()))) == len(set(words)) == len(set(run.tolist()))


def test_query_on_tables_with_gaps(spark, odd):
    rows = [(r.text, r.lang, r.source) for r in queries.documents(spark, odd).collect()]
    got = [tuple(r) for r in queries.source_differences(spark, odd).collect()]
    assert set(got) == plain(rows, 30, 50) and len(got) == len(set(got))
