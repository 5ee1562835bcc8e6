"""Every operator on awkward tables: NULLs in all columns, empty and very long
texts, repeated rows, columns named like an operator's own, and no rows."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger.llm import (bpe, exact_dedup, language, language_model, licenses, mixing, quality,
                           secret_scan, sharding, simhash)

SCHEMA = ("doc_id long, text string, lang string, source string, row string, own string, key int, "
          "bucket string, score string, kept string, fingerprint string, copies int, size int")
CLASH = ("r", "o", 1, "b", "s", "k", "f", 9, 9)
LONG = "a long text goes on and on, " * 40_000
ROWS = [(1, "Some words here.", "en", "a", *CLASH), (1, "Some words here.", "en", "a", *CLASH),
        (2, "", "en", "b", *CLASH), (None, None, None, None, *[None] * len(CLASH)),
        (3, LONG, "en", "b", *CLASH), (4, " \t\n", None, "a", *CLASH),
        (5, "Ein anderer Text für die Übung.", "de", None, *CLASH)]


def tokenizer():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ALL_ROWS = {
    "encode": lambda d: bpe.encode(d, tokenizer()),
    "shard": lambda d: sharding.shard(d, F.octet_length("text"), 100),
    "likelihood": lambda d: language_model.score(d, language_model.train(d)),
    "language": lambda d: language.identify(d, language.fit(d)),
    "mix": lambda d: mixing.mix(d, mixing.word_count()),
    "licenses": licenses.scan,
    "linked": lambda d: simhash.linked(simhash.fingerprints(d)),
    "quality": quality.judge,
    "members": exact_dedup.members,
    "secrets": lambda d: secret_scan.scan(d, secret_scan.learn(secret_scan.labelled(d))),
}


@pytest.mark.parametrize("name", ALL_ROWS)
def test_keeps_all_rows_and_columns(spark, name):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = ALL_ROWS[name](df)
    assert set(df.columns) <= set(got.columns) and len(set(got.columns)) == len(got.columns)
    texts = sorted(r.text or "" for r in got.collect())
    assert texts == sorted(r[1] or "" for r in ROWS)
    assert ALL_ROWS[name](df.limit(0)).collect() == []


@pytest.mark.parametrize("keep", [exact_dedup.deduplicated, simhash.keep_one])
def test_keeps_one_row_of_each_group(spark, keep):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = keep(df).collect()
    # NULL, empty and blank texts are alike; document 2 has the smallest id
    # among those equally long, but the blank one is longer.
    blank = 4 if keep is exact_dedup.deduplicated else 2
    assert sorted(r.doc_id for r in got) == sorted([1, blank, 3, 5])
    assert keep(df).columns == df.columns
    assert keep(df.limit(0)).collect() == []
