"""Operators against plain restatements of what they compute."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import (bpe, components, exact_dedup, language, language_model, license_templates, licenses,
                           mixing, quality, secret_scan, sharding, simhash)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts(seed, n, letters="ab cd\n'st!é1 theing", most=60):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, most))) for _ in range(n)]


def str_row(row):
    """Values as text, so that rows with None can be sorted."""
    return tuple(map(str, row))


def test_token_ids_equal_the_tokenizers_library():
    codec, other = bpe.Codec(bpe.read_definition(PATH)), Tokenizer.from_file(PATH)
    odd = ["<|endoftext|>a <|endoftext|>", "don't we'll", "½²٣Ⅷ", "\x1c a\x1fb", "a" * 99, "😀 é 日本語",
           " 　 x\xa0y\x85 z", "word " * 300_000]
    for text in odd + texts(1, 3000):
        ids = codec.encode(text)
        want = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:50]
        assert codec.decode(ids) == other.decode(want, skip_special_tokens=False)


def test_short_words_go_on_from_remembered_starts(monkeypatch):
    codec, other = bpe.Codec(bpe.read_definition(PATH)), Tokenizer.from_file(PATH)
    monkeypatch.setattr(codec, "word_ids", None)  # the walk over a whole word
    for text in ["think thinking thinkingly, überthinking's", "house houses household; householder"]:
        want = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == want


def test_languages_of_held_out_sentences(spark):
    words = {"en": "the and of with this that house river".split(),
             "de": "der die und mit dieser haus fluss über".split()}
    draw = random.Random(2)
    rows = [(" ".join(draw.choices(words[k], k=6)), k) for k in words for _ in range(60)]
    model = language.fit(spark.createDataFrame(rows[::2], "text string, lang string"))
    got = language.identify(spark.createDataFrame(rows[1::2], "text string, lang string"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got)
    none = spark.createDataFrame([("12 !",), (None,)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(none, model).collect()} == {("und", 0.0)}


def test_near_fingerprints_link(spark, monkeypatch):
    # Crowded nodes are divided from eight fingerprints on.
    monkeypatch.setattr(simhash, "CROWDED", 8)
    draw = random.Random(3)
    codes = [draw.getrandbits(64) for _ in range(40)]
    codes += [c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in codes for _ in range(5)]
    codes = [c - (1 << 64) if c >> 63 else c for c in codes]
    got = simhash.linked(spark.createDataFrame(list(enumerate(codes)), "doc_id long, fingerprint long"))
    root = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            for j in range(i):
                if ((a ^ codes[j]) & (1 << 64) - 1).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
        if _ > 5:
            break
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))


def test_crowded_nodes_are_divided_without_losing_links(spark, monkeypatch):
    # Fingerprints that differ in twelve bits only: patterns alone can't tell them apart.
    monkeypatch.setattr(simhash, "CROWDED", 64)
    draw = random.Random(8)
    codes = sorted({sum(1 << 5 * b for b in range(12) if draw.random() < 0.5) for _ in range(1500)})
    prints = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    nodes = {}
    for r in simhash._nodes(prints, 3, levels=0).collect():
        nodes.setdefault(r.node, set()).add(r.fingerprint)
    assert max(map(len, nodes.values())) < 4 * 64
    for a in codes:
        together = set().union(*(held for held in nodes.values() if a in held))
        assert all(b in together for b in codes if (a ^ b).bit_count() <= 3)
    assert {r.component_id for r in simhash.linked(prints, "fingerprint").collect()} == {codes[0]}


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 50)] + [(90, 80)], "a long, b long")
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {k: 0 for k in range(51)} | {80: 80, 90: 80}


def test_targets_are_shared_again_when_cut():
    got = mixing.targets({"a": 10, "b": 100, None: 100}, share=1.5)
    assert got["a"] == 20 and math.isclose(sum(got.values()), 315)
    assert math.isclose(got[None], 2 * got["b"])
    assert mixing.targets({}) == {}


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(4)
    rows = [(k, "abc"[min(2, k % 6)], draw.randint(1, 50)) for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words int")
    got = mixing.mix(df, df["words"]).collect()
    for source in "abc":
        own = [r for r in got if r.source == source]
        assert math.isclose(sum(r.words * r.copies for r in own), own[0].target, rel_tol=0.01)
        assert max(r.copies for r in own) <= 2
    assert sorted(got) == sorted(mixing.mix(df.repartition(7), df["words"]).collect())


def test_shards_fit_their_limit(spark):
    # A third of the rows has one id; one row alone is over the limit.
    rows = [(k if k % 3 else 0, 10) for k in range(3000)] + [(9999, 5000)]
    df = spark.createDataFrame(rows, "doc_id long, size int")
    got = sharding.shard(df, df["size"], 400).collect()
    held = Counter()
    for r in got:
        held[r.shard] += r["size"]
    assert len(got) == len(rows) and sorted(held.values())[-2] <= 400 and max(held.values()) == 5000
    names = sorted(k for k, size in held.items() if size <= 400)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_exact_copies(spark):
    rows = [(3, "a b"), (1, "ab"), (2, "a  b"), (4, "a b"), (5, None), (6, "")]
    got = exact_dedup.members(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {
        1: (2, 3, False), 2: (2, 3, True), 3: (2, 3, False), 4: (4, 1, True), 5: (5, 2, True), 6: (5, 2, False)}


@pytest.mark.parametrize("limit, keys", [(1 << 18, None), (300, None), (300, 3), (300, 1)])
def test_exact_copies_equal_brute_force(spark, monkeypatch, limit, keys):
    """Small buckets divide the table, the most frequent text gets pages of its
    own, and with few keys different texts share a chain."""
    monkeypatch.setattr(exact_dedup, "BUCKET_BYTES", limit)
    if keys:
        monkeypatch.setattr(exact_dedup, "hashed", lambda text: (F.crc32(text) % keys).cast("long"))
    draw = random.Random(limit)
    some = texts(6, 60, "ab \n\u00a0é", 5) + [None, "the same text"]
    rows = [(draw.choice([None, *range(90)]), draw.choice(some) if draw.random() < 0.6 else "the same  text")
            for _ in range(400)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(
            (-len(text or ""), doc_id is None, doc_id))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_dedup.members(df, columns=["doc_id"]).collect()
    assert sorted(r[:3] + r[4:] for r in map(str_row, got)) == sorted(map(str_row, (
        (doc_id, min(own)[2], len(own), hashlib.sha256(text.encode()).hexdigest())
        for text, own in groups.items() for _, _, doc_id in own)))
    assert sorted((r.text_sha256, str(r.doc_id)) for r in got if r.kept) == sorted(
        (hashlib.sha256(text.encode()).hexdigest(), str(min(own)[2])) for text, own in groups.items())
    left = exact_dedup.deduplicated(df).collect()
    assert sorted(str(r.doc_id) for r in left) == sorted(str(min(own)[2]) for own in groups.values())


def test_repeated_words(spark):
    some = texts(5, 300, "ab   \n", 120)
    got = quality.judge(spark.createDataFrame(list(enumerate(some)), "n int, text string")).collect()
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        assert r.n_words == len(words)
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})


def test_lines_decide_quality(spark):
    good = ("The harbour opened early, and three boats left before the rain began.\n"
            "Nobody had expected such weather so late in spring.\nAll rights reserved.")
    menu = "\n".join(f"Home{k} | News{k} | Sport{k} | Login{k}" for k in range(9))
    got = quality.judge(spark.createDataFrame([(good,), (menu,)], "text string")).collect()
    assert {r.text == good: r.kept for r in got} == {True: True, False: False}
    assert "rights reserved" not in next(r.cleaned for r in got if r.kept)


def test_menus_and_shouting_without_signs(spark):
    entries = ("Home", "News", "Contact", "About us", "Our team", "Careers", "Press", "Terms and conditions",
               "Help", "Shop", "Gift cards", "Site map")
    bad = ["\n".join(entries), "\n\n".join(entries),
           "BUY TWO LAMPS TODAY!\nTHE OFFER ENDS AT NOON!\nNOBODY SELLS THEM CHEAPER!\nCOME AND SEE!",
           "THIS IS THE ONLY SHOP IN TOWN THAT SELLS LAMPS AT SUCH A PRICE"]
    good = ["THE OLD HARBOUR\nHistory\nThe harbour was built by fishermen who came from the north.\nTrade\n"
            "Salt and wool left the town on small ships every spring.",
            "You need:\n- two eggs\n- brown sugar\n- some flour\n- cold milk\n- a pinch of salt\n- butter",
            "The tide went out,\nthe boats lay still\nand gulls came down\nfrom off the hill;\n"
            "no lamp was lit,\nno rope was drawn,\nuntil the wind\nbrought back the dawn."]
    got = quality.judge(spark.createDataFrame([(t,) for t in bad + good], "text string")).collect()
    assert {r.text for r in got if r.kept} == set(good)
    assert all(r.cleaned == r.text for r in got if r.kept)


def test_license_templates():
    template = licenses.Template("granted to [the] {2} holder [of this copy] now")
    for text, want in [("granted to holder now", True), ("granted to the one two holder of this copy now", True),
                       ("granted to a b c d holder now", False), ("granted to holder of this now", False)]:
        assert template.accepts(b" " + text.encode() + b" ", 1) == want, text


def test_licenses_and_their_variants():
    def filled(label, holder="the copyright holder"):
        # Leave out what may be left out and put a name where one may stand.
        text, before = license_templates.TEMPLATES[label][0], None
        while text != before:
            text, before = re.sub(r"\[[^\[\]]*\]", "", text), text
        return re.sub(r"\{\d+\}", holder, text)

    program = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "{} as published by the Free Software Foundation, either version {} of the License, or later.")
    work = "This work is licensed under a Creative Commons {} International License."
    wanted = {label: filled(label) for label in ("mit", "json", "isc", "0bsd", "bsd", "bsd-4", "unlicense")} | {
        "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "gpl-2": program.format("General Public License", 2), "gpl-3": program.format("General Public License", 3),
        "lgpl-2": program.format("Library General Public License", 2),
        "lgpl-2.1": program.format("Lesser General Public License", 2.1),
        "lgpl-3": program.format("Lesser General Public License", 3),
        "agpl-3": program.format("Affero General Public License", 3),
        "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "epl-2": "made available under the terms of the Eclipse Public License 2.0",
        "cc-by": work.format("Attribution 4.0"), "cc-by-sa": work.format("Attribution-ShareAlike 4.0"),
        "cc-by-nd": work.format("Attribution-NoDerivatives 4.0"),
        "cc-by-nc": work.format("Attribution-NonCommercial 4.0"),
        "cc-by-nc-sa": work.format("Attribution-NonCommercial-ShareAlike 4.0"),
        "cc-by-nc-nd": work.format("Attribution-NonCommercial-NoDerivatives 4.0")}
    assert wanted.keys() == license_templates.TEMPLATES.keys()
    templates = {k: [licenses.Template(t) for t in own] for k, own in license_templates.TEMPLATES.items()}
    for label, text in wanted.items():
        assert licenses._scan(text, templates)[5] == [label], label


# The credentials are made up for the test.
def test_secrets(spark):
    key = "qX7" + "Rz0KpV2mLw9TbYc4"
    text = f"é secret = 'abc' token:abcdef12 x AKIA{'Z9' * 8} {'0af' * 8} see {key} internationalisation2020"
    docs = spark.createDataFrame([(text,)] + [("ordinary words make up most of the text " * 5,)] * 20, "text string")
    got = secret_scan.scan(docs, secret_scan.learn(secret_scan.labelled(docs))).filter("text like '%AKIA%'").first()
    found = [(s.kind, text[s.start:s.end]) for s in got.secrets]
    assert found == [("assign", "token:abcdef12"), ("access", "AKIA" + "Z9" * 8), ("hex", "0af" * 8), ("random", key)]


# The keys are random strings made up for the test.
def test_keys_without_digits(spark):
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(draw.choices(letters, k=20)) for _ in range(50)]
    names = ["getHttpServletRequest", "internationalisation", "parseUserAccountSettings", "MaximumLikelihoodEstimator",
             "read_all_documents_from_table", "well-known-and-often-used", "src/main/resources/templates"]
    prose = ("The parser reads all documents from the main table, then estimates the most likely account settings "
             "for every user; well known names and often used resources are requested from the server. ")
    docs = spark.createDataFrame([(prose * 5,)] * 40 + [(t,) for t in keys + names], "text string")
    got = secret_scan.scan(docs, secret_scan.learn(secret_scan.labelled(docs.limit(40)))).filter("size(secrets) > 0")
    found = {r.text for r in got.collect()}
    assert not found & set(names) and len(found & set(keys)) >= 48


@pytest.mark.parametrize("rounds", [2])
def test_likelihood_prefers_order(spark, rounds):
    rows = [("one two three four five six seven eight nine ten " * 200,)] * 40
    model = language_model.train(spark.createDataFrame(rows, "text string"), rounds=rounds)
    mixed = rows[0][0].split()
    random.Random(6).shuffle(mixed)
    both = spark.createDataFrame([(0, rows[0][0]), (1, " ".join(mixed))], "n int, text string")
    got = {r.n: r.mean_log_likelihood for r in language_model.score(both, model).collect()}
    assert got[0] > got[1] + 0.5


def test_vocabulary_grows_and_its_probabilities_add_up(spark):
    sizes = []
    for n in (200, 3000):
        words = [f"w{k * k % 977}" for k in range(n)] + ["the"] * n
        docs = spark.createDataFrame([(" ".join(words[k::7]),) for k in range(7)], "text string")
        model = language_model.train(docs, words=4)
        sizes.append(len(model.words))
        unknown = set(words) - set(model.words)
        for length in {len(w) for w in words}:
            numbers = [model.numbers(w)[0] for w in set(words) if len(w) == length]
            own = [i for i in numbers if model.kinds[i] == length]
            # One more word of each length stands for those that the corpus lacks.
            assert math.isclose(np.exp(model.shares[own + [length]]).sum(), 1)
        assert all(model.numbers(w)[0] == len(w) for w in unknown)
    assert sizes[0] < sizes[1]


def test_likelihood_of_rarer_words_depends_on_their_neighbours(spark):
    # All words have one length and are equally frequent.
    words = [f"w{k}" for k in range(100, 500)]
    docs = spark.createDataFrame([(" ".join(words * 20),)] * 40, "text string")
    model = language_model.train(docs, rounds=2)
    mixed = random.Random(7).sample(words, len(words))
    both = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(mixed))], "n int, text string")
    got = {r.n: r.mean_log_likelihood for r in language_model.score(both, model).collect()}
    assert got[0] > got[1] + 0.5
    # Whatever the neighbours, the probabilities of all words add up.
    every = np.arange(len(model.kinds))
    around = np.repeat(model.numbers("w101 w102 w104 w105")[:, None], len(every), axis=1)
    assert math.isclose(np.exp(model.predict(around, every)).sum(), 1, rel_tol=1e-3)


# The credentials are random strings made up for the test.
def test_exact_secrets_equal_plain_patterns(spark):
    draw = random.Random(9)
    bits = ["secret=", "api_key: '", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é ", "token", "-", ".", "\n", "x", "Zq9"]
    some = ["".join(draw.choices(bits, k=draw.choice([0, 5, 40, 900]))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
    got = secret_scan.scan(docs, secret_scan.learn(secret_scan.labelled(docs))).collect()
    for r in got:
        want = [(m.start(), m.end()) for _, pattern, group, least in secret_scan.PATTERNS
                for m in re.finditer(pattern.replace("(?i:(password|passwd|secret|token|api_?key))",
                                                     "((?i:password|passwd|secret|token|api_?key))"), r.text)
                if len(m[group]) >= least]
        assert sorted((s.start, s.end) for s in r.secrets if s.kind != "random") == sorted(want)
        for s in r.secrets:
            if s.kind == "random":
                assert all(end <= s.start or start >= s.end for start, end in want)


def test_many_long_strings_take_linear_time(spark):
    import time
    draw = random.Random(10)
    word = lambda: "".join(draw.choices("abcdefghijklmnopQRSTUVWXYZ0123456789", k=18))
    took = []
    for n in (20_000, 20_000, 100_000):
        docs = spark.createDataFrame([(" ".join(word() for _ in range(n)),)], "text string")
        ratios = [1.0] * len(secret_scan.LETTERS) ** 2
        start = time.perf_counter()
        assert secret_scan.scan(docs, ratios).selectExpr("size(secrets)").first()[0] == n
        took.append(time.perf_counter() - start)
    assert took[2] < 12 * took[1]


def test_boilerplate_needs_whole_words_and_a_second_sign(spark):
    good = ["The catalog includes maps of the harbour, and every visitor may take one home without paying.",
            "Bake each cookie for nine minutes until its edges turn brown, then let them cool on a rack.",
            "The clerk asked her to log in the parcels that had come by boat before the storm reached us."]
    line = "Der Hafen öffnete früh, und drei Boote fuhren hinaus, bevor der Regen am Nachmittag begann."
    bad = ["Alle Rechte vorbehalten", "Diese Website verwendet Cookies, damit wir Ihnen die besten Inhalte zeigen können.",
           "Tous droits réservés.", "Notre site utilise des cookies pour mesurer le nombre de visites de chaque page.",
           "Todos los derechos reservados", "Lea nuestra política de privacidad antes de usar este sitio por primera vez, por favor.",
           "We use cookies to give you the best experience on our website every time that you visit."]
    got = quality.judge(spark.createDataFrame([(t,) for t in good] + [(f"{line}\n{t}",) for t in bad], "text string")).collect()
    assert all(r.kept and r.cleaned == r.text for r in got if r.text in good)
    assert [r.cleaned for r in got[len(good):]] == [line] * len(bad)


def test_language_blocks_lose_no_ngram(monkeypatch):
    text = "".join(texts(11, 1, "aßİ é1", 500))
    whole = [np.bincount(b, minlength=language.BUCKETS) for b in language._buckets(
        np.concatenate([language._codes(text), np.full(2, 32, np.uint32)]))]
    monkeypatch.setattr(language, "BLOCK", 7)
    parts = [np.zeros(language.BUCKETS, dtype=int) for _ in range(3)]
    for _, (starts, ends), codes in language._blocks([text]):
        for total, buckets in zip(parts, language._buckets(codes)):
            for start, end in zip(starts, ends):
                total += np.bincount(buckets[start:end], minlength=language.BUCKETS)
    assert all((a == b).all() for a, b in zip(whole, parts))


def test_languages_learned_do_not_depend_on_ids(spark):
    rows = [(k, f"{w} house {k % 50}", w) for k, w in enumerate(["the", "das", "la"] * 200)]
    models = [language.fit(spark.createDataFrame([(k * f, *r) for k, *r in rows], "doc_id long, text string, lang string"),
                           per_language=20) for f in (1, 77)]
    assert (models[0].weights == models[1].weights).all() and models[0].languages == ["das", "la", "the"]
