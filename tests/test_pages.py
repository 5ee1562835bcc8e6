"""Extraction from stored pages.  All pages here are made up for the tests."""

import datetime as dt

import pytest

from skyledger.operators.extract import page_elements, page_table_rows
from skyledger.plans import companies, esg

SEARCH = """<html><body><p class="filler">x</p>
<table class="other"><tr><td>no</td></tr></table>
<table class="lookup-table"><tr><th>Name</th><th>Symbol</th></tr>
<tr><td>Alpha <b>Air</b></td><td> AAA.XS </td></tr>
<tr><td>Beta</td><td></td></tr>
<tr><td>Gamma</td><td>GGG.XS</td></tr></table></body></html>"""

SEARCH_TRUNCATED = """<html><body><table class="lookup-table"><tr><th>Symbol</th></tr>
<tr><td>ZZZ.XS</td></tr>"""

PROFILE = """<html><body><div><h1 class="co-name">Alpha <span>Air</span> AG</h1></div>
<section class="co-desc"><p>Runs an airport.</p></section>
<span class="co-field">Sector: Industrials</span><span class="co-field">Industry: Airport Services</span>
<p class="co-addr">Postfach 1<br/>1000 Alpha</p>
<a class="co-phone">+41.12.345.6789</a><a class="co-web" href="x">www.alpha.example</a></body></html>"""

PROFILE_NO_PHONE = """<html><body><h1 class="co-name">Gamma AG</h1>
<section class="co-desc">Gamma.</section><span class="co-field">Industry: Airports</span>
<p class="co-addr">Road 2<br/>2000 Gamma</p><a class="co-web">www.gamma.example</a></body></html>"""

ESG = """<html><body><h2 class="esg-title">Old Name</h2><h2 class="esg-title">Alpha Air AG</h2>
<div><span class="esg-score">21.5</span><span class="esg-pct">50th percentile</span>
<span class="esg-level">Low</span></div>
<span class="risk-score">1.5</span><span class="risk-score">n/a</span><span class="risk-score">3.0</span>
<span class="esg-score extra">99</span></body></html>"""


def pages(spark):
    rows = [(1, "https://f.example/lookup?s=a", "search", dt.datetime(2021, 1, 1), SEARCH),
            (2, "https://f.example/lookup?s=b", "search", dt.datetime(2021, 1, 1), SEARCH_TRUNCATED),
            (3, "https://f.example/quote/AAA.XS/profile", "profile", dt.datetime(2021, 1, 1), PROFILE),
            (4, "https://f.example/quote/GGG.XS/profile", "profile", dt.datetime(2021, 1, 1),
             PROFILE_NO_PHONE),
            (5, "https://e.example/company/AAA.XS", "esg", dt.datetime(2021, 1, 1), ESG),
            (6, "https://e.example/company/ERR", "esg", dt.datetime(2021, 1, 1), "<html>Error 500")]
    return spark.createDataFrame(rows, "page_id long, url string, kind string, "
                                 "fetched_at timestamp_ntz, html string")


def test_table_rows_and_truncation():
    assert page_table_rows(SEARCH, "lookup-table") == [
        ["Name", "Symbol"], ["Alpha Air", "AAA.XS"], ["Beta", ""], ["Gamma", "GGG.XS"]]
    assert page_table_rows(SEARCH, "lookup-table", skip_rows=1)[0] == ["Alpha Air", "AAA.XS"]
    assert page_table_rows(SEARCH_TRUNCATED, "lookup-table") == []
    assert page_table_rows(SEARCH, "lookup-table", index=1) == []


def test_elements_exact_class_and_order():
    got = page_elements(ESG, [(None, "esg-score"), (None, "risk-score")])
    assert [(c, p, t) for _, c, p, t in got] == [
        ("esg-score", 0, "21.5"), ("risk-score", 0, "1.5"), ("risk-score", 1, "n/a"),
        ("risk-score", 2, "3.0")]


def test_symbols(spark):
    got = sorted(r.symbol for r in companies.listed_symbols(pages(spark)).collect())
    assert got == ["AAA.XS", "GGG.XS"]


def test_profile_records(spark):
    recs = {r.page_id: r for r in companies.profile_records(pages(spark)).collect()}
    a = recs[3]
    assert (a.ticker, a.company_name, a.industry, a.addressl1, a.addressl2, a.phone, a.rejected) == (
        "AAA.XS", "Alpha Air AG", "Airport Services", "Postfach 1", "1000 Alpha",
        "+41.12.345.6789", False)
    assert recs[4].rejected and recs[4].phone is None


def test_directory_joins_listed_accepted_profiles(spark):
    rows = companies.directory(pages(spark)).collect()
    assert [(r.ticker, r.phone_prefix, r.phone) for r in rows] == [("AAA.XS", "+41", "123456789")]


def test_esg_rows(spark):
    peers = spark.createDataFrame([("Peer Co", 10.0, None, None, None, None, None)],
                                  "airport string, esg_score double, percentile string, level string, "
                                  "environment_risk double, social_risk double, governance_risk double")
    rows = {r.airport: r for r in esg.ratings(pages(spark), peers).collect()}
    a = rows["Alpha Air AG"]
    assert (a.esg_score, a.percentile, a.level, a.environment_risk, a.social_risk,
            a.governance_risk) == (21.5, "50th percentile", "Low", 1.5, None, 3.0)
    assert None in rows and rows[None].esg_score is None
    assert rows["Peer Co"].esg_score == 10.0


def test_peer_ranking_ties(spark):
    rated = spark.createDataFrame([(" A ", 2.0), ("A", 1.0), ("B", 1.0), ("C", 3.0), ("D", None)],
                                  "airport string, esg_score double")
    got = sorted((r.airport, r.esg_score, r.rank, r.peers) for r in esg.peer_ranking(rated).collect())
    assert got == [("A", 1.0, 1, 3), ("B", 1.0, 1, 3), ("C", 3.0, 3, 3)]


def test_name_mismatches(spark):
    rated = spark.createDataFrame([("Alpha Air A.G.",), ("Alpha Air AG",), ("Nobody",)], "airport string")
    comps = spark.createDataFrame([("Alpha Air AG",), ("alpha-air ag",)], "company_name string")
    got = sorted(tuple(r) for r in esg.name_mismatches(rated, comps).collect())
    assert got == [("Alpha Air A.G.", "Alpha Air AG"), ("Nobody", None)]


def test_generic_record_and_matches(spark):
    from skyledger.operators.extract import extract_matches, extract_record
    fields = {"name": ("h1", "co-name"), "phone": ("a", "co-phone")}
    ok, rejected = extract_record(pages(spark).filter("kind = 'profile'"), fields)
    assert [(r.page_id, r.name) for r in ok.collect()] == [(3, "Alpha Air AG")]
    assert [r.page_id for r in rejected.collect()] == [4]
    last = extract_matches(pages(spark), "h2", "esg-title", pick="last").collect()
    assert [(r.page_id, r.value) for r in last] == [(5, "Alpha Air AG")]
    every = extract_matches(pages(spark), "h2", "esg-title").orderBy("pos").collect()
    assert [r.value for r in every] == ["Old Name", "Alpha Air AG"]


@pytest.mark.parametrize("name", ["extract_esg_fields", "esg_ratings", "esg_peer_ranking",
                                  "esg_name_mismatches"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_esg_queries_match_sql(spark, request, name, which):
    from compare import assert_same, duck
    from skyledger.plans.sql import statement
    root = request.getfixturevalue(which)
    assert_same(getattr(esg, name)(spark, root), duck(root), statement(name))


@pytest.mark.parametrize("name", ["extract_page_tables", "search_symbols",
                                  "extract_profile_records", "company_directory",
                                  "profile_layers_roundtrip"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_queries_match_sql(spark, request, name, which):
    from compare import assert_same, duck
    from skyledger.plans.sql import statement
    root = request.getfixturevalue(which)
    assert_same(getattr(companies, name)(spark, root), duck(root), statement(name))
