"""Patterns in the daily flights of each airport: its slump, and what to expect
in the weeks to come."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import traffic

SLUMP = ("airport_code string, first_date date, last_date date, days bigint, mean_during double, "
         "mean_outside double, change double, ended boolean")


def lowest_run(values: list[int]) -> tuple[int, int] | None:
    """First and last place of the run of successive values, lower on average
    than the others, that splits them best: the squared distances from the means
    of run and rest are smallest.  Ties go to the earliest start, then end."""
    n, before = len(values), np.concatenate([[0], np.cumsum(np.array(values, dtype=np.int64))])
    total, found = int(before[-1]), []
    for length in range(1, n):
        # How far each run of this length lies below its share of the total.
        below = total * length - (before[length:] - before[:-length]).astype(float) * n
        best = below.max()
        if best > 0:
            near = np.flatnonzero(below >= best * (1 - 1e-12))
            found += [(best ** 2 / (length * (n - length)), int(i), length) for i in near]
    if not found:
        return None
    most = max(gain for gain, *_ in found)

    def exact(start: int, length: int) -> Fraction:
        below = total * length - int(before[start + length] - before[start]) * n
        return Fraction(below ** 2, length * (n - length))

    close = [(-exact(i, length), i, length) for gain, i, length in found if gain >= most * (1 - 1e-9)]
    _, start, length = min(close)
    return start, start + length - 1


def slumps(totals: DataFrame) -> DataFrame:
    """The slump of each airport in its daily totals.  An airport has one row a
    day, so one task can weigh all its runs."""

    def slump(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        flights = days["flights"].astype("int64").tolist()
        run = lowest_run(flights)
        if run is None:
            return pd.DataFrame(columns=[c.split()[0] for c in SLUMP.split(", ")])
        first, last = run
        inside, outside = flights[first:last + 1], flights[:first] + flights[last + 1:]
        during, rest = sum(inside) / len(inside), sum(outside) / len(outside)
        return pd.DataFrame([{
            "airport_code": days["airport_code"].iloc[0], "first_date": days["date"].iloc[first],
            "last_date": days["date"].iloc[last], "days": len(inside), "mean_during": during,
            "mean_outside": rest, "change": during / rest - 1 if rest else None, "ended": last + 1 < len(flights)}])

    return (totals.filter(F.col("flights").isNotNull()).select("airport_code", "date", "flights")
            .groupBy("airport_code").applyInPandas(slump, SLUMP))


def traffic_slumps(spark: SparkSession, root: str) -> DataFrame:
    """When each airport's traffic slumped and rebounded, and how deep it fell."""
    return slumps(traffic.airport_daily_totals(spark, root))


def expected_flights(known: DataFrame, start: str, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Flights to expect of each airport on ``horizon`` days from ``start``: the
    median of its last ``weeks`` same weekdays in the daily totals ``known``, or
    of its last four weeks if those lack that weekday.

    A median passes over single odd days, which a forecast from the latest week
    repeats.  Airports without flights in the last four weeks have no rows.
    """
    first = F.lit(start).cast("date")
    days_before = F.datediff(first, "date")
    recent = (known.filter(F.col("flights").isNotNull() & days_before.between(1, 7 * weeks))
              .select("airport_code", F.weekday("date").alias("weekday"), "flights", days_before.alias("before")))
    lately = recent.filter("before <= 28").groupBy("airport_code").agg(F.median("flights").alias("level"))
    usual = recent.groupBy("airport_code", "weekday").agg(F.median("flights").alias("usual"))
    dates = F.explode(F.sequence(first, F.date_add(first, horizon - 1)))
    return (lately.select("airport_code", "level", dates.alias("date")).withColumn("weekday", F.weekday("date"))
            .join(usual, ["airport_code", "weekday"], "left")
            .select("airport_code", "date",
                    F.greatest(F.coalesce("usual", "level"), F.lit(0.0)).alias("expected_flights")))


def forecast_daily_flights(spark: SparkSession, root: str, start: str = "2021-12-01", horizon: int = 28) -> DataFrame:
    """Expected daily flights of each airport from ``start`` on, worked out from
    rows dated before it alone, beside the flights that were counted later."""
    raw = traffic.movements(spark, root)
    earlier = traffic.with_report_date(raw).filter(F.col("date") < F.lit(start).cast("date")).drop("date")
    known, counted = (traffic.daily_totals_by_airport(traffic.clean_movements(rows)) for rows in (earlier, raw))
    return expected_flights(known, start, horizon).join(
        counted.select("airport_code", "date", "flights"), ["airport_code", "date"], "left")
