import datetime as dt

from skyledger.streaming import movements

SCHEMA = ("airport_code string, counter_id bigint, report_date string, departures bigint, "
          "arrivals bigint, merged string, page_no int, line_no int, loaded_at timestamp_ntz")


def t(day, hour=0):
    return dt.datetime(2021, 3, day, hour)


# Rows are made up for the test: a repeat, a restatement, a late row, NULL
# counts, an unparsable date and two airports.
LOADS = [
    [("AAA", 1, "01.03.21", 10, 12, None, 0, 0, t(2)),
     ("AAA", 1, "01.03.21", 10, 12, None, 0, 0, t(2)),
     ("AAA", 2, "01.03.21", 5, None, None, 0, 0, t(2)),
     ("BBB", 3, "2021-03-01", 7, 7, None, 0, 0, t(2))],
    [("AAA", 1, "01.03.21", 20, 12, None, 0, 0, t(5)),
     ("AAA", 2, "02.03.21", None, None, "4 6", 0, 1, t(3)),
     ("AAA", 2, "xx.03.21", 1, 1, None, 0, 2, t(3))],
    [("AAA", 2, "01.03.21", 3, 9, None, 0, 0, t(20)),
     ("BBB", 3, " 02.03.21 ", None, 8, None, 0, 1, t(25))],
]


def expected(rows):
    best = {}
    for r in rows:
        d = r[2].strip()
        try:
            day = dt.datetime.strptime(d, "%d.%m.%y").date() if "." in d else dt.date.fromisoformat(d)
        except ValueError:
            continue
        key = (r[1], day)
        rank = (r[8], -1 if r[3] is None else r[3], -1 if r[4] is None else r[4])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r[0], r[3], r[4])
    totals = {}
    for (_, day), (_, airport, dep, arr) in best.items():
        cur = totals.setdefault((airport, day), [None, None, 0])
        if dep is not None:
            cur[0] = (cur[0] or 0) + dep
        if arr is not None:
            cur[1] = (cur[1] or 0) + arr
        cur[2] += 1
    return {k: tuple(v) for k, v in totals.items()}


def test_feed_restarts_and_matches_fold(spark, tmp_path):
    src = tmp_path / "in"
    out = str(tmp_path / "out")
    for i, rows in enumerate(LOADS[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(src / f"load={i}"))
    feed_dir = str(src)
    # The source watches one folder of files; put each load's files there.
    flat = tmp_path / "flat"
    flat.mkdir()
    for i in range(2):
        for f in (src / f"load={i}").glob("*.parquet"):
            (flat / f"{i}-{f.name}").write_bytes(f.read_bytes())
    movements.run_feed(spark, str(flat), out, max_files_per_trigger=1).awaitTermination()
    first = {(r.airport_code, r.date): (r.departures, r.arrivals, r.counters)
             for r in movements.read_totals(spark, out).collect()}
    assert first == expected(LOADS[0] + LOADS[1])
    spark.createDataFrame(LOADS[2], SCHEMA).coalesce(1).write.parquet(str(src / "load=2"))
    for f in (src / "load=2").glob("*.parquet"):
        (flat / f"2-{f.name}").write_bytes(f.read_bytes())
    movements.run_feed(spark, str(flat), out, max_files_per_trigger=1).awaitTermination()
    final = {(r.airport_code, r.date): (r.departures, r.arrivals, r.counters)
             for r in movements.read_totals(spark, out).collect()}
    assert final == expected(LOADS[0] + LOADS[1] + LOADS[2])
