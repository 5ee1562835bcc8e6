"""Share quotes: scraped text rows to typed, deduplicated daily prices, and
the reports and checks built on them.

Cleaning is per ticker (one row per trading day, so groups are bounded);
the pipeline hash-partitions the quotes by ticker once and the dedup,
per-ticker means and windows reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_date
from skyledger.functions.numbers import row_mean, to_number
from skyledger.operators.clean import column_shares, mask_above
from skyledger.operators.profile import (box_stats, cast_failures,
                                         rows_with_nulls, value_counts)
from skyledger.operators.relational import any_column_matches, top_n_per_group
from skyledger.operators.reshape import column_names, pivot_wide
from skyledger.sources.tables import read_raw

QUOTE_DATE_FORMAT = "MMM dd, yyyy"
PRICES = ["open", "high", "low", "close", "adj_close"]
# Columns whose spikes are masked and whose gaps take the row mean; adjusted
# close is never masked but still enters the row average.
MASKED = ["open", "high", "low", "close"]
NOTICE_PATTERN = "Close|Dividend"
SPIKE_LIMIT = 500.0


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "share_quotes")


def quote_date(c="quote_date"):
    return parse_date(c, [QUOTE_DATE_FORMAT])


def clean_quotes(raw: DataFrame, limit: float = SPIKE_LIMIT) -> DataFrame:
    """Typed daily prices per ticker.

    In order: drop notice rows (any cell containing ``Close`` or
    ``Dividend``), drop volume, parse the date, cast prices (unparsable is
    NULL), fill a missing open/high/low/close with the mean of the row's
    other such cells, remove exact repeats, mask open/high/low/close above
    ``limit``, fill remaining gaps with the ticker's column mean and add
    the row average of the five prices.
    """
    from pyspark.sql import Window

    # Repeats are dropped where they are read, before a ticker's rows meet in one task.
    rows = (raw.filter(~any_column_matches(raw, NOTICE_PATTERN))
               .select("ticker", "quote_date", *PRICES).distinct().repartition("ticker")
               .select("ticker", quote_date().alias("date"),
                       *[to_number(c).alias(c) for c in PRICES]))
    mean4 = row_mean(MASKED)
    rows = rows.withColumns({c: F.coalesce(F.col(c), mean4) for c in MASKED})
    rows = mask_above(rows.dropDuplicates(), MASKED, limit)
    w = Window.partitionBy("ticker")
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in PRICES})
    return rows.withColumn("average", row_mean(PRICES))


def clean_share_prices(spark: SparkSession, root: str) -> DataFrame:
    return clean_quotes(quotes(spark, root))


def monthly_mean_close(prices: DataFrame) -> DataFrame:
    return (prices.filter(F.col("date").isNotNull())
                  .groupBy("ticker", F.last_day("date").alias("month_end"))
                  .agg(F.avg("close").alias("close")))


def monthly_close(spark: SparkSession, root: str) -> DataFrame:
    """Mean closing price per ticker and calendar month."""
    return monthly_mean_close(clean_share_prices(spark, root))


def close_stats(prices: DataFrame) -> DataFrame:
    return prices.groupBy("ticker").agg(F.avg("close").alias("mean_share_price"),
                                        F.max("close").alias("max_share_price"),
                                        F.min("close").alias("min_share_price"))


def share_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """All-time mean, maximum and minimum close per ticker."""
    return close_stats(clean_share_prices(spark, root))


def yearly_price_change(spark: SparkSession, root: str) -> DataFrame:
    """First and last close of each ticker-year and the relative change (NULL
    after a first close of 0).

    Rows sharing the first or last date are averaged first; then the value
    at the earliest and latest date is picked with ``min_by``/``max_by``,
    so both steps are plain grouped aggregates.
    """
    daily = (clean_share_prices(spark, root).filter(F.col("date").isNotNull())
             .groupBy("ticker", "date").agg(F.avg("close").alias("close")))
    yearly = daily.groupBy("ticker", F.year("date").alias("year")).agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"))
    return yearly.withColumn("change", F.try_divide("last_close", "first_close") - 1)


def first_quote_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest ``n`` quotes per ticker (ties: close text, then open)."""
    rows = quotes(spark, root).withColumn("date", quote_date()).filter(F.col("date").isNotNull())
    top = top_n_per_group(rows, "ticker",
                          [F.col("date").desc(), F.col("close").asc_nulls_last(),
                           F.col("open").asc_nulls_last()], n)
    return top.select("ticker", "date", "rank", "close")


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of every parsable price column."""
    raw = quotes(spark, root)
    parsed = raw.select(*[to_number(c).alias(c) for c in PRICES])
    return box_stats(parsed, PRICES)


def quote_column_shares(spark: SparkSession, root: str, min_share: float = 0.5
                        ) -> DataFrame:
    shares = column_shares(quotes(spark, root), placeholders=["-"])
    return shares.withColumn("dropped", (F.col("placeholder_share") >= 1.0)
                             | (F.col("placeholder_share") > min_share))


def drop_empty_quote_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which quote columns are all missing or mostly ``-``, and so dropped."""
    return quote_column_shares(spark, root)


def volume_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(quotes(spark, root), "volume")


def _parses_as_number(c):
    return F.trim(c).try_cast("double")


def quote_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Stored values that do not parse as their intended type, counted."""
    parsers = {"quote_date": lambda c: F.try_to_date(F.trim(c), QUOTE_DATE_FORMAT)}
    parsers.update({c: _parses_as_number for c in PRICES + ["volume"]})
    return cast_failures(quotes(spark, root), parsers)


def quote_rows_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    return rows_with_nulls(quotes(spark, root))


def validate_quotes(raw: DataFrame) -> DataFrame:
    """Raw quotes with ``reason``: ``date`` when the date does not parse,
    else ``price`` when a non-null price does not parse, else NULL."""
    bad_price = F.lit(False)
    for c in PRICES:
        bad_price = bad_price | (F.col(c).isNotNull() & _parses_as_number(F.col(c)).isNull())
    return raw.withColumn("reason", F.when(quote_date().isNull(), F.lit("date"))
                          .when(bad_price, F.lit("price")))


def quarantine_bad_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows that fail validation, with the reason."""
    return (validate_quotes(quotes(spark, root)).filter(F.col("reason").isNotNull())
            .select("ticker", "quote_date", "reason"))


def split_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that pass, with their types, and those that fail, with the reason."""
    checked = validate_quotes(raw)
    typed = (checked.filter(F.col("reason").isNull())
             .select("ticker", quote_date().alias("date"),
                     *[to_number(c).alias(c) for c in PRICES], "volume"))
    return typed, checked.filter(F.col("reason").isNotNull())


def close_volatility(prices_df: DataFrame) -> DataFrame:
    return (prices_df.filter(F.col("date").isNotNull())
                     .groupBy("ticker", F.last_day("date").alias("month_end"))
                     .agg(F.count(F.lit(1)).alias("days"), F.min("close").alias("min_close"),
                          F.max("close").alias("max_close"),
                          F.stddev_samp("close").alias("sd_close")))


def monthly_price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month of the cleaned prices: trading days, lowest and
    highest close and the sample standard deviation of the close."""
    return close_volatility(clean_share_prices(spark, root))


def drawdowns(prices: DataFrame) -> DataFrame:
    """Each ticker's deepest fall from an earlier high, and its recovery.

    Of several closes on one day the highest counts.  ``fall`` is relative to
    the highest close so far, which has to be above 0; a ticker that never
    falls has ``fall`` 0 and no dates.
    """
    daily = (prices.filter(F.col("date").isNotNull() & F.col("close").isNotNull())
             .groupBy("ticker", "date").agg(F.max("close").alias("close")))
    so_far = Window.partitionBy("ticker").orderBy("date")
    fall = F.when(F.col("high") > 0, F.col("close") / F.col("high") - 1)
    days = daily.withColumn("high", F.max("close").over(so_far)).withColumn("fall", fall)
    # The day each high was first reached, and the next day that reached it again.
    days = days.withColumn("high_date", F.min("date").over(Window.partitionBy("ticker", "high")))
    after = so_far.rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("recovery", F.min(F.when(F.col("close") >= F.col("high"), F.col("date"))).over(after))
    low = days.filter(F.col("fall").isNotNull()).groupBy("ticker").agg(
        F.min_by(F.struct("*"), F.struct("fall", "date")).alias("low"))
    fell = F.col("low.fall") < 0
    return low.select("ticker", F.col("low.fall").alias("fall"), *[
        F.when(fell, F.col(f"low.{name}")).alias(as_name) for name, as_name in (
            ("high_date", "peak_date"), ("high", "peak_close"), ("date", "trough_date"),
            ("close", "trough_close"), ("recovery", "recovery_date"))])


def share_price_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the deepest fall of the cleaned close from an earlier high."""
    return drawdowns(clean_share_prices(spark, root))


def close_wide(monthly_close: DataFrame, tickers, prefix: str = "close_") -> DataFrame:
    """Month-end rows with one mean-close column per listed ticker."""
    names = list(tickers)
    return pivot_wide(monthly_close, "month_end", "ticker", "close", names, column_names(names, prefix))


def share_price_wide(spark: SparkSession, root: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Monthly mean close with one column per ticker: the given ones, or all
    that have prices (one column each, so for up to a few thousand)."""
    monthly = monthly_close(spark, root)
    if tickers is None:
        tickers = [r[0] for r in quotes(spark, root).select("ticker").distinct().sort("ticker").collect()]
    return close_wide(monthly, tickers)


DIVIDEND = r"^\s*(\S+)\s+Dividend\s*$"


def reinvested(prices_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Monthly value of 100 put into each share at its first close, when every
    dividend buys more shares at the close of the day that it is paid.

    A dividend without a close on its date is paid on the next date with one;
    those up to the first close and after the last one are left out.  Several
    closes on a date count as their mean, equal dividends on a date once.
    """
    closes = (prices_df.filter(F.col("date").isNotNull() & (F.col("close") > 0))
              .groupBy("ticker", "date").agg(F.avg("close").alias("close")))
    amount = to_number(F.regexp_extract("open", DIVIDEND, 1))
    paid = (raw.select("ticker", quote_date().alias("date"), amount.alias("dividend"))
            .filter(F.col("date").isNotNull() & (F.col("dividend") > 0)).distinct()
            .groupBy("ticker", "date").agg(F.sum("dividend").alias("dividend")))
    by_date = Window.partitionBy("ticker").orderBy("date")
    closed = F.when(F.col("close").isNotNull(), F.col("date"))
    held = F.count("close").over(by_date.rowsBetween(Window.unboundedPreceding, -1)) > 0
    days = (closes.join(paid, ["ticker", "date"], "full")
            .select("ticker", "close", F.when(held, F.col("dividend")).alias("dividend"),
                    F.first(closed, ignorenulls=True).over(
                        by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("date"))
            .filter("date IS NOT NULL").groupBy("ticker", "date")
            .agg(F.max("close").alias("close"), F.coalesce(F.sum("dividend"), F.lit(0.0)).alias("dividend")))
    growth = F.sum(F.log1p(F.col("dividend") / F.col("close"))).over(by_date)
    valued = days.withColumn("value", 100 * F.exp(growth) * F.col("close") / F.first("close").over(by_date))
    return valued.groupBy("ticker", F.last_day("date").alias("month_end")).agg(
        F.max_by("close", "date").alias("close"), F.sum("dividend").alias("dividends"),
        F.max_by("value", "date").alias("value"))


def total_return_index(spark: SparkSession, root: str) -> DataFrame:
    """What 100 invested in each share became month by month, dividends included."""
    return reinvested(clean_share_prices(spark, root), quotes(spark, root))
