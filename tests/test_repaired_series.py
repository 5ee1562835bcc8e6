"""Cleaning steps on small tables made up for the tests, with expected rows
worked out by hand."""

import datetime as dt

from skyledger.plans import cases, companies, esg, reports, traffic
from skyledger.streaming import movements

FEED = ("airport_code string, counter_id bigint, report_date string, departures bigint, "
        "arrivals bigint, merged string, page_no int, line_no int, loaded_at timestamp_ntz")


def moved(day, departures, arrivals, merged=None, loaded=1, counter=1):
    return ("AAA", counter, day, departures, arrivals, merged, 0, 0, dt.datetime(2021, 4, loaded))


def test_gaps_after_fused_cells_repeats_and_restatements(spark):
    rows = [moved("01.03.21", 10, 20), moved("01.03.21", 10, 20),
            moved("02.03.21", None, None, "40 -30"),       # fused: present
            moved("04.03.21", 5, 5), moved("04.03.21", 20, 10, loaded=2),  # restated
            moved("05.03.21", 1, None),                     # incomplete: absent
            moved("06.03.21", 7, 7), moved("06.03.21", None, 7, loaded=2),  # restated as incomplete
            moved("02.04.21", 4, 5), moved("no date", 1, 1), moved("01.03.21", 1, 1, counter=2)]
    got = traffic.movement_gaps(spark.createDataFrame(rows, FEED)).collect()
    days = {r.date: (r.departures, r.arrivals) for r in got}
    assert all(r.counter_id == 1 for r in got) and len(got) == len(days) == 29
    # March: departures 10, -30, 20 and arrivals 20, 40, 10.
    assert {v for d, v in days.items() if d.month == 3} == {(0, 23)}
    assert days[dt.date(2021, 4, 1)] == (4, 5)
    assert not {dt.date(2021, 3, 2), dt.date(2021, 3, 4)} & days.keys()


def test_dirty_company_layer(spark):
    clean = spark.createDataFrame([(k, f"t{k}", "p") for k in (1, 2, 2, 3)], "company_id long, ticker string, phone string")
    ids = lambda df: sorted((r.company_id, r.ticker or "", r.phone) for r in df.collect())
    assert ids(companies.dirtify_profiles(clean)) == [
        (1, "t1", "p"), (1, "t1", "p"), (2, "t2", "p"), (2, "t2", "p"), (3, "", "p")]
    assert ids(companies.dirtify_profiles(clean, {2, 3}, {2})) == [
        (1, "t1", "p"), *[(2, "", "p")] * 4, (3, "t3", "p"), (3, "t3", "p")]


def test_page_fields_lose_all_white_space_around_them(spark):
    profile = ('<h1 class="co-name">\n  Foo <b>AG</b>\t</h1><section class="co-desc">&nbsp;Runs\nan airport. </section>'
               '<span class="co-field">\n Industry: Airports\r\n</span><p class="co-addr">\n  Street 1<br/>\n  8000 City\n</p>'
               '<a class="co-phone">\n+41 1</a><a class="co-web">\nfoo.example </a>')
    rating = '<h2 class="esg-title">\n Foo AG\n</h2><span class="esg-score">\n 12.5 </span>'
    pages = spark.createDataFrame([(1, "/quote/FOO.XS", "profile", profile), (2, "/esg", "esg", rating)],
                                  "page_id long, url string, kind string, html string")
    got = companies.profile_records(pages).first()
    assert tuple(got)[1:] == ("FOO.XS", "Foo AG", "Runs\nan airport.", "Airports", "Street 1", "8000 City",
                              "+41 1", "foo.example", False)
    rated = esg.ratings_from_pages(pages).first()
    assert (rated.airport, rated.esg_score) == ("Foo AG", 12.5)


def test_wide_cases_with_two_rows_a_day(spark):
    day = dt.date(2021, 1, 1)
    daily = spark.createDataFrame([("Côte d'Ivoire", day, 1.0), ("Côte d'Ivoire", day, 2.0), ("Peru", day, None)],
                                  "country string, date date, new_cases double")
    got = reports.cases_wide(daily, ["Côte d'Ivoire", "Peru", "peru"])
    assert got.columns == ["date", "new_cases_côte_d_ivoire", "new_cases_peru", "new_cases_peru__2"]
    assert tuple(got.first()) == (day, 3.0, None, None)


CASES = ("location string, continent string, report_date string, total_cases double, new_cases double, "
         "stringency_index double, population string")


def test_copies_count_towards_present_totals(spark):
    rows = [("X", "E", "2021-01-01", 1.0, 1.0, None, "100")] * 3 + [("X", "E", "2021-01-02", None, None, 5.0, "n/a")] * 4
    rows += [("Y", "E", "2021-01-01", 1.0, 1.0, None, "1")] * 2 + [("World", None, "2021-01-01", 1.0, 1.0, None, "1")] * 9
    got = cases.clean_cases(spark.createDataFrame(rows, CASES), min_count=3).sort("date").collect()
    assert [(r.country, r.total_cases, r.new_cases, r.population) for r in got] == [
        ("X", 1.0, 1.0, 100.0), ("X", 1.0, 0.0, 100.0)]


def test_copies_of_a_frequent_location_meet_before_the_windows(spark):
    plan = cases.clean_cases(spark.createDataFrame([("X", "E", "2021-01-01", 1.0, 1.0, None, "1")], CASES))
    steps = plan._jdf.queryExecution().executedPlan().toString()
    # The lowest shuffle comes after a partial aggregation on whole rows.
    assert "partial_count" in steps[steps.rindex("Exchange hashpartitioning"):]


def test_feed_that_starts_without_readable_dates(spark, tmp_path):
    out = str(tmp_path)
    loads = [[], [moved("no date", 1, 1)], [moved("01.03.21", 1, 2)], [moved("01.03.21", 3, None, loaded=2)],
             [moved("02.03.21", 5, 5, counter=2)], [moved("01.03.21", 9, 9)]]
    for number, rows in enumerate(loads):
        movements.merge_batch(spark.createDataFrame(rows, FEED), number, out)
        if number < 2:
            assert movements.read_totals(spark, out).collect() == []
    got = {r.date.day: (r.departures, r.arrivals, r.counters) for r in movements.read_totals(spark, out).collect()}
    assert got == {1: (3, None, 1), 2: (5, 5, 1)}


def test_every_batch_is_in_one_part():
    held = {}
    for number in range(70):
        taken_up = set(movements.parts(number)) - set(movements.parts(number + 1))
        held[number] = {number}.union(*[held[k] for k in taken_up])
        assert sorted(b for part in movements.parts(number + 1) for b in held[part]) == list(range(number + 1))
    assert max(len(movements.parts(k)) for k in range(70)) <= 6
