"""Daily movement counters: repair, dedup, outlier removal and gap filling.

Raw rows come from monthly report pages: one row per counter and day, with
text dates, fused cells, repeats, restatements and late arrivals.  Work is
keyed by ``counter_id``: a counter is one daily series, so after dedup it
holds at most one row per calendar day however large the table grows.  The
cleaning pipeline hash-partitions the raw rows by ``counter_id`` once;
dates are parsed and fused cells split after that shuffle, and the dedup,
both two-sigma passes and the gap filling are windows over the same
partitioning, so the big table is shuffled a single time.  Anything keyed
by airport (one airport may hold a large share of the rows) is a grouped
aggregate with partial aggregation instead.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import date_format_of, parse_date
from skyledger.functions.numbers import to_whole_number
from skyledger.functions.text import split_once
from skyledger.operators.clean import (fill_date_gaps, fill_series_gaps,
                                       flag_sigma_outliers_series, missing_dates,
                                       sigma_filter_series)
from skyledger.operators.defects import (drop_every_nth, inject_nulls,
                                         scale_every_nth)
from skyledger.operators.profile import column_stats
from skyledger.operators.relational import by_series, tasks_for
from skyledger.session import scratch_path
from skyledger.sources.files import write_layers
from skyledger.sources.tables import read_raw

# Text date formats of the report pages, in the order they are tried.
REPORT_DATE_FORMATS = ["dd.MM.yy", "yyyy-MM-dd"]

COUNTS = ["departures", "arrivals"]


def movements(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "daily_movements")


def with_report_date(df: DataFrame, out: str = "date") -> DataFrame:
    """Parse ``report_date`` (trimmed; ``dd.MM.yy`` with years 20yy, or ISO)."""
    return df.withColumn(out, parse_date("report_date", REPORT_DATE_FORMATS))


def repair_merged(df: DataFrame, merged: str = "merged") -> DataFrame:
    """Split fused ``"<arrivals> <departures>"`` cells into the two counts.

    Where ``merged`` is set, the text before its first space is arrivals and
    the rest departures, each trimmed and read as a whole number (NULL if
    not one); elsewhere the row keeps its own counts.
    """
    first, rest = split_once(merged, " ")
    has = F.col(merged).isNotNull()
    return df.withColumns({
        "arrivals": F.when(has, to_whole_number(first)).otherwise(F.col("arrivals")),
        "departures": F.when(has, to_whole_number(rest)).otherwise(F.col("departures")),
    })


def clean_series(df: DataFrame, k: float = 2.0) -> DataFrame:
    """Outlier removal and gap filling of per-counter daily series.

    Input columns: airport_code, counter_id, date, departures, arrivals
    (one row per counter and date), hash-partitioned by ``counter_id``.
    Departures and then arrivals pass the two-sigma rule per counter;
    absent days between a counter's first and last surviving date are
    added with the counter's rounded monthly means.  A counter is one daily
    series, so each window holds at most one row per calendar day.
    """
    keys = ["counter_id"]
    base = df.select("airport_code", "counter_id", "date", *COUNTS)
    kept = sigma_filter_series(base, COUNTS, k=k, by="counter_id")
    filled = fill_series_gaps(kept, "date", COUNTS, by=keys, flag="imputed")
    return filled.select("airport_code", "counter_id", "date", "departures",
                         "arrivals",
                         (F.col("departures") + F.col("arrivals")).alias("flights"),
                         "imputed")


def current_movements(raw: DataFrame, columns, repair: bool = False) -> DataFrame:
    """The current row per counter and date, with the date parsed.

    The rows are hash-partitioned by ``counter_id`` once, as read; dates
    are parsed (and, with ``repair``, fused cells split) after the shuffle,
    once per row.  The latest ``loaded_at`` wins (ties: larger departures,
    then arrivals, NULL lowest).  Rows whose date does not parse are
    dropped after the window through a flag, so the parse is not repeated
    below the shuffle.
    """
    rows = (raw.select("airport_code", "counter_id", "report_date", "merged",
                       "loaded_at", *COUNTS)
               .transform(by_series, "counter_id"))
    if repair:
        rows = repair_merged(rows)
    rows = with_report_date(rows).withColumn("_dated", F.col("date").isNotNull())
    w = Window.partitionBy("counter_id", "date").orderBy(
        *[F.col(c).desc_nulls_last() for c in ["loaded_at", "departures", "arrivals"]])
    return (rows.withColumn("_rn", F.row_number().over(w))
                .filter((F.col("_rn") == 1) & F.col("_dated"))
                .select(*columns))


def clean_movements(raw: DataFrame, k: float = 2.0) -> DataFrame:
    """Raw movement rows to gap-free daily series per counter: fused cells
    split, the current row per counter and day, then :func:`clean_series`."""
    return clean_series(current_movements(
        raw, ["airport_code", "counter_id", "date", *COUNTS], repair=True), k)


def clean_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily departures, arrivals and flights per counter, with
    outliers removed and absent days imputed from monthly means."""
    return clean_movements(movements(spark, root))


def repair_merged_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row aligned to one schema, fused cells split."""
    return (repair_merged(movements(spark, root))
            .select("airport_code", "counter_id", "report_date", "arrivals",
                    "departures"))


def sigma_filter_movements(spark: SparkSession, root: str, k: float = 2.0
                           ) -> DataFrame:
    """Raw rows that pass the two-sigma rule per counter, departures first."""
    raw = movements(spark, root)
    return (flag_sigma_outliers_series(by_series(raw, "counter_id"), COUNTS, k=k,
                                       by="counter_id", reason="_why")
            .filter(F.col("_why").isNull()).select(*raw.columns))


def traffic_outlier_report(spark: SparkSession, root: str, k: float = 2.0
                           ) -> DataFrame:
    """Raw rows the two-sigma rule removes, with the first failing test."""
    raw = movements(spark, root)
    return (flag_sigma_outliers_series(by_series(raw, "counter_id"), COUNTS, k=k,
                                       by="counter_id", reason="reason")
            .filter(F.col("reason").isNotNull())
            .select("counter_id", "report_date", "departures", "arrivals", "reason"))


def _dated_by_counter(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows hash-partitioned by counter, with the date parsed after the
    shuffle (NULL where it does not parse; callers ignore those rows)."""
    return with_report_date(movements(spark, root)
                            .select("counter_id", "report_date", *COUNTS)
                            .transform(by_series, "counter_id"))


def missing_movement_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with no row strictly inside each counter's first and last date."""
    return missing_dates(_dated_by_counter(spark, root), "date", by="counter_id")


def movement_gaps(raw: DataFrame) -> DataFrame:
    """Absent days of each counter with its rounded monthly means as stand-in
    counts.  A day is present if its current row, with fused cells split, has
    both counts, whatever their size."""
    rows = (current_movements(raw, ["counter_id", "date", *COUNTS], repair=True)
            .filter(F.col("departures").isNotNull() & F.col("arrivals").isNotNull()))
    filled = fill_date_gaps(rows, "date", COUNTS, by="counter_id", flag="_added")
    return filled.filter("_added").select("counter_id", "date", *COUNTS)


def fill_movement_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days that a counter lacks between its first and last one, with stand-in
    counts (no outlier removal)."""
    return movement_gaps(movements(spark, root))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per counter: span, days present and absent, repeated rows, blanks.

    Pre-aggregating before the shuffle would not shrink the data (there is
    about one row per counter and day), so the rows are hash-partitioned by
    ``counter_id`` as read and everything, date parsing included, runs
    after the shuffle.  Rows whose date does not parse are left out through
    conditional aggregates.  A counter belongs to one airport, so the
    airport is a grouping key.
    """
    rows = with_report_date(movements(spark, root)
                            .select("airport_code", "counter_id", "report_date", *COUNTS)
                            .transform(by_series, "counter_id"))
    dated = F.col("date").isNotNull()
    out = rows.groupBy("counter_id", "airport_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days_present"),
        F.count_if(dated).alias("_rows"),
        F.count_if(dated & F.col("departures").isNull()).alias("null_departures"),
        F.count_if(dated & F.col("arrivals").isNull()).alias("null_arrivals"))
    return (out.filter(F.col("_rows") > 0)
               .select("counter_id", "airport_code", "first_date", "last_date",
                       "days_present",
                       (F.datediff("last_date", "first_date") + 1
                        - F.col("days_present")).cast("bigint").alias("days_absent"),
                       (F.col("_rows") - F.col("days_present")).alias("extra_rows"),
                       "null_departures", "null_arrivals"))


def movement_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table mean, sample sd, min, max and count of both counts."""
    return column_stats(movements(spark, root), COUNTS)


def parse_movement_dates(spark: SparkSession, root: str) -> DataFrame:
    """Rows per date format of ``report_date``, with the parsed span."""
    df = movements(spark, root)
    df = df.select(date_format_of("report_date", REPORT_DATE_FORMATS).alias("format"),
                   parse_date("report_date", REPORT_DATE_FORMATS).alias("date"))
    return df.groupBy("format").agg(F.count(F.lit(1)).alias("rows"),
                                    F.min("date").alias("min_date"),
                                    F.max("date").alias("max_date"))


def merge_late_movements(spark: SparkSession, root: str) -> DataFrame:
    """The current row per counter and day after all loads so far."""
    return current_movements(movements(spark, root),
                             ["airport_code", "counter_id", "date", "departures",
                              "arrivals", "merged", "loaded_at"])


def airport_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily counts summed over each airport's counters."""
    return daily_totals_by_airport(clean_daily_traffic(spark, root))


def daily_totals_by_airport(clean: DataFrame) -> DataFrame:
    return clean.groupBy("airport_code", "date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.sum("flights").alias("flights"), F.count(F.lit(1)).alias("counters"),
        F.count_if("imputed").alias("imputed_counters"))


def dirtify_series(clean: DataFrame, every: int = 10, spike_every: int = 60,
                   spike: int = 10, negative_every: int = 55, negative: int = -5,
                   blank_every: int = 65) -> DataFrame:
    """A reproducible dirty layer of daily series.

    ``pos`` is a row's 0-based position among its counter's rows of the same
    month, ``g`` its position in the whole series (both by date, counted
    before removal).  Rows with ``pos % every = 0`` go; of the rest,
    departures are multiplied by ``spike`` where ``g % spike_every = 0``,
    arrivals by ``negative`` where ``g % negative_every = 0``, and
    departures blanked where ``g % blank_every = 0``.
    """
    by_month = Window.partitionBy("counter_id", F.trunc("date", "month")).orderBy("date")
    by_series = Window.partitionBy("counter_id").orderBy("date")
    df = (clean.select("counter_id", "date", *COUNTS)
               .withColumn("_pos", F.row_number().over(by_month) - 1)
               .withColumn("_g", F.row_number().over(by_series) - 1))
    df = drop_every_nth(df, "_pos", every)
    df = scale_every_nth(df, "_g", "departures", spike_every, spike)
    df = scale_every_nth(df, "_g", "arrivals", negative_every, negative)
    df = inject_nulls(df, "departures", F.pmod("_g", F.lit(blank_every)) == 0)
    return df.select("counter_id", "date", *COUNTS)


def dirtify_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Dirty layer of the cleaned daily series (see :func:`dirtify_series`)."""
    return dirtify_series(clean_daily_traffic(spark, root))


def restage_series(dirty: DataFrame, airports: DataFrame, k: float = 2.0
                   ) -> DataFrame:
    """Clean a dirty layer again with the same rules as the raw feed."""
    rows = (by_series(dirty, "counter_id").dropDuplicates(["counter_id", "date"])
            .join(airports, "counter_id"))
    return clean_series(rows, k)


def write_traffic_layers(src: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write cleaned series, their dirty layer and its repair under ``out``.

    Each layer is written and read back before the next is derived, so the
    lineage stays short and a rerun replaces the layers.
    """
    spark = src.sparkSession
    return write_layers(src, out, {
        "src": lambda df: df,
        "dirty": lambda df: dirtify_series(by_series(df, "counter_id")),
        "stage": lambda df: restage_series(
            df, spark.read.parquet(f"{out.rstrip('/')}/src")
                 .select("counter_id", "airport_code").distinct()),
    })


def traffic_layers(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the src, dirty and stage layers under ``out``; count each."""
    layers = write_traffic_layers(clean_daily_traffic(spark, root), out)
    counts = [layer.select(F.lit(name).alias("layer"),
                           F.count(F.lit(1)).alias("rows"))
              for name, layer in layers.items()]
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def daily_traffic_layers(spark: SparkSession, root: str) -> DataFrame:
    """Layer row counts, with the layers written under the checkpoint root."""
    return traffic_layers(spark, root, scratch_path(spark, "daily_traffic_layers"))


def imputed_share(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("counter_id", F.last_day("date").alias("month_end"))
                 .agg(F.count(F.lit(1)).alias("days"),
                      F.count_if("imputed").alias("imputed_days"))
                 .withColumn("imputed_share", F.col("imputed_days") / F.col("days")))


def imputed_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per counter and month of the cleaned series: days, imputed days and
    their share, to see where the stand-in counts carry a report."""
    return imputed_share(clean_daily_traffic(spark, root))


def repair_accuracy(src: DataFrame, dirty: DataFrame, stage: DataFrame) -> DataFrame:
    """Per counter and kind of damage (removed, changed, none): days, days that
    came back, days that came back exactly, and the mean error in flights.

    All three layers have one row per counter and date, so they are joined on
    those without spreading.  Flights are the sum of both counts in every layer,
    so only the counts are moved."""
    keys, tasks = ["counter_id", "date"], tasks_for(src)

    def layer(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(*keys, *COUNTS)
        return (by_series(rows, *keys, tasks=tasks) if tasks > 1 else rows).alias(name)

    def on(name: str) -> Column:
        return reduce(and_, [F.col(f"src.{k}") == F.col(f"{name}.{k}") for k in keys])

    def same(name: str) -> Column:
        return reduce(and_, [F.col(f"{name}.{c}").eqNullSafe(F.col(f"src.{c}")) for c in COUNTS])

    def flights(name: str) -> Column:
        return F.col(f"{name}.departures") + F.col(f"{name}.arrivals")

    days = (layer(src, "src").join(layer(dirty, "dirty"), on("dirty"), "left")
            .join(layer(stage, "stage"), on("stage"), "left"))
    damage = (F.when(F.col("dirty.date").isNull(), "removed").when(~same("dirty"), "changed").otherwise("none"))
    returned = F.col("stage.date").isNotNull()
    return days.groupBy("src.counter_id", damage.alias("damage")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(returned).alias("returned_days"),
        F.count_if(returned & same("stage")).alias("exact_days"),
        F.avg(F.abs(flights("stage") - flights("src"))).alias("mean_error"))


def daily_repair_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well cleaning restores the daily series after known defects."""
    out = scratch_path(spark, "daily_repair_accuracy")
    return repair_accuracy(**write_traffic_layers(clean_daily_traffic(spark, root), out))


def flight_revisions(raw: DataFrame, as_of: str) -> DataFrame:
    """Monthly flights per airport as known before ``as_of`` and as known now."""
    moment = F.lit(as_of).cast("timestamp_ntz")

    def monthly(rows: DataFrame, name: str) -> DataFrame:
        return (clean_movements(rows).groupBy("airport_code", F.last_day("date").alias("month_end"))
                .agg(F.sum("flights").alias(name)))

    both = monthly(raw.filter(F.col("loaded_at") < moment), "flights_then").join(
        monthly(raw, "flights_now"), ["airport_code", "month_end"], "full")
    return (both.filter(F.col("month_end") < moment.cast("date"))
                .select("airport_code", "month_end", "flights_then", "flights_now",
                        (F.col("flights_now") - F.col("flights_then")).alias("change")))


def flight_report_revisions(spark: SparkSession, root: str, as_of: str = "2021-09-01 00:00:00") -> DataFrame:
    """Which monthly flight figures changed since a report date, because rows
    arrived late or were restated."""
    return flight_revisions(movements(spark, root), as_of)
