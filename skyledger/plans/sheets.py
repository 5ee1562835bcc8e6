"""Monthly traffic sheets: stacked yearly regions of a spreadsheet, cut into
long monthly facts per company, airport label, category and month.

A sheet is one ``doc_id`` of about 121 grid rows.  Windows run per sheet
(or per six-row block), so their groups stay small however many sheets
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_number
from skyledger.operators.grid import label_blocks, slice_grid
from skyledger.operators.relational import with_row_id
from skyledger.session import shared_path
from skyledger.sources.store import replace_table
from skyledger.sources.tables import read_raw

# Header rows (0-based) of the yearly regions and the year each one holds.
YEAR_REGIONS = {5: 2021, 34: 2020, 63: 2019, 92: 2018}
REGION_ROWS = 24    # rows after each header: four blocks of six
BLOCK_ROWS = 6      # a label row and five measure rows
SHEET_WIDTH = 13    # label cell and twelve months


def sheets(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "traffic_sheets")


def regions(grid: DataFrame) -> DataFrame:
    """Yearly regions of every sheet: ``doc_id, year, pos, cells``."""
    return slice_grid(grid, YEAR_REGIONS, REGION_ROWS, SHEET_WIDTH)


def blocks(sliced: DataFrame, *kept: str) -> DataFrame:
    """Measure rows with the airport label of their block, and the ``kept``
    columns."""
    labelled = label_blocks(sliced.filter(F.col("pos") >= 1), ["doc_id", "year"],
                            "pos", BLOCK_ROWS, first=1, label="airport")
    return labelled.select("doc_id", "year", "pos", "airport",
                           F.trim(F.get(F.col("cells"), 0)).alias("category"),
                           F.slice("cells", 2, 12).alias("values"), *kept)


def sheet_facts(grid: DataFrame) -> DataFrame:
    """Long monthly facts from the sheets; exact repeats appear once.

    The month of a value cell comes from its region's header (Austrian
    month names), falling back to its position when a header cell is
    not a month name.  Cells that are not only digits give no row.  Company,
    months and labels come from windows that share one shuffle by sheet.
    """
    company = F.max(F.when(F.col("row_no") == 0, F.trim(F.get("cells", 0)))).over(
        Window.partitionBy("doc_id"))
    months = F.max(F.when(F.col("pos") == 0, F.slice("cells", 2, 12))).over(
        Window.partitionBy("doc_id", "year"))
    sliced = regions(grid.withColumn("company_name", company)).withColumn("_months", months)
    cells = blocks(sliced, "company_name", "_months").select(
        "company_name", "year", "airport", "category",
        F.posexplode(F.arrays_zip(F.col("values").alias("v"), F.col("_months").alias("m")))
        .alias("_i", "_cell"))
    text = F.trim(F.col("_cell.v"))
    month = F.coalesce(month_number(F.col("_cell.m")), F.col("_i") + 1)
    facts = (cells.filter(text.rlike(r"^[0-9]+$"))
                  .select("company_name", "airport", "category",
                          F.make_date("year", month, F.lit(1)).alias("month"),
                          text.cast("bigint").alias("amount")))
    return facts.distinct()


def slice_sheet_regions(spark: SparkSession, root: str) -> DataFrame:
    """The four yearly regions of each sheet, tagged with their year."""
    return regions(sheets(spark, root)).select("doc_id", "year", "pos", "cells")


def label_sheet_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Measure rows of each region with their block's airport label."""
    return blocks(regions(sheets(spark, root))).select(
        "doc_id", "year", "airport", "category", "values")


def monthly_traffic_from_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Long monthly traffic facts from the stored sheets."""
    return sheet_facts(sheets(spark, root))


def dirtify_facts(facts: DataFrame, spike_every: int = 40, spike: int = 5,
                  blank_every: int = 24) -> DataFrame:
    """A reproducible dirty monthly layer.

    ``g`` is each row's 0-based position by company_name, airport,
    category, month (then amount).  Zero rows are copied once more (the
    copy keeps its row's position); amounts are multiplied by ``spike``
    where ``g % spike_every = 0`` and blanked where ``g % blank_every = 0``.
    """
    cols = facts.columns
    ranked = with_row_id(facts, ["company_name", "airport", "category", "month", "amount"],
                         name="_g")
    doubled = ranked.unionByName(ranked.filter(F.col("amount") == 0))
    g = F.col("_g")
    amount = F.when(F.pmod(g, F.lit(spike_every)) == 0, F.col("amount") * spike) \
              .otherwise(F.col("amount"))
    amount = F.when(F.pmod(g, F.lit(blank_every)) == 0, F.lit(None).cast("bigint")) \
              .otherwise(amount)
    return doubled.withColumn("amount", amount).select(*cols)


def dirtify_monthly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return dirtify_facts(sheet_facts(sheets(spark, root)))


def category_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("company_name", "airport", "category",
                         F.year("month").alias("year")).agg(F.sum("amount").alias("amount"))


def sheet_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sheet totals per company, airport label and category
    (passengers, movements, freight, transfer and local passengers)."""
    return category_totals(monthly_traffic_from_sheets(spark, root))


def repair_months(facts: DataFrame, k: float = 2.0) -> DataFrame:
    """One amount per series (company, airport label and category) and month,
    without zeros, conflicting and implausibly high amounts, and with stand-ins
    for what is then missing between a series' first and last month.

    Of several amounts the smallest but zero counts; those above the mean plus
    ``k`` standard deviations of their series go.  A stand-in is the mean of the
    nearest amounts before and after.  ``reported`` keeps the smallest amount of
    the input.  A series has one row a month, so its windows stay small.
    """
    series = ["company_name", "airport", "category"]
    whole, by_month = Window.partitionBy(*series), Window.partitionBy(*series).orderBy("month")
    amount = F.col("amount")
    rows = (facts.groupBy(*series, "month")
            .agg(F.min("amount").alias("reported"), F.min(F.when(amount != 0, amount)).alias("amount")))
    high = amount > F.avg("amount").over(whole) + k * F.stddev_samp("amount").over(whole)
    rows = rows.withColumn("high", high).withColumn("amount", F.when(~F.coalesce("high", F.lit(False)), amount))
    # Months without a row at all, up to the row after them.
    following = F.add_months(F.lead("month").over(by_month), -1)
    rows = (rows.withColumn("last", F.greatest("month", following))
            .select(*series, "reported", "amount", F.col("month").alias("own"),
                    F.explode(F.expr("sequence(month, last, interval 1 month)")).alias("month")))
    own = F.col("month") == F.col("own")
    rows = rows.withColumns({c: F.when(own, F.col(c)) for c in ("reported", "amount")})
    before = F.last("amount", ignorenulls=True).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("amount", ignorenulls=True).over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (rows.withColumns({"before": before, "after": after})
            .filter("before IS NOT NULL AND after IS NOT NULL")
            .select(*series, "month", F.coalesce("amount", F.bround(
                (F.col("before") + F.col("after")).cast("decimal(20,0)") / 2).cast("bigint")).alias("amount"),
                "reported", F.col("amount").isNull().alias("imputed")))


def repair_monthly_traffic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The sheets' monthly figures with missing and implausible months replaced,
    written as a table under ``out`` (by default a fixed folder under the
    checkpoint root) and read back."""
    return replace_table(spark, out or shared_path(spark, "tables"), "repaired_monthly_traffic",
                         repair_months(monthly_traffic_from_sheets(spark, root)))
