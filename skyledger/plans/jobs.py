"""Jobs that write side outputs next to the main tables.

Each job adds its tables to the set that a run writes; readers see them once
the run commits the set.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from skyledger.operators.clean import flag_sigma_outliers_series
from skyledger.operators.relational import by_series
from skyledger.plans import companies, esg, prices, traffic
from skyledger.sources.store import TableSet


def write_profile_records(tables: TableSet, root: str) -> None:
    """Profile records of stored pages, accepted and rejected apart, and the
    directory of listed companies built from the accepted ones."""
    pages = companies.web_pages(tables.spark, root)
    records = tables.aside("all_profile_records", companies.profile_records(pages))
    tables.write("profile_records", records.filter(~F.col("rejected")).drop("rejected"))
    tables.write("rejected_pages", records.filter(F.col("rejected")).drop("rejected"))
    tables.write("company_directory", companies.directory(pages, records))


def write_outlier_side_table(tables: TableSet, root: str, k: float = 2.0) -> None:
    """Raw movement rows split by the two-sigma rule: kept rows, and removed
    rows with the reason, as a side table for review."""
    raw = traffic.movements(tables.spark, root)
    flagged = tables.aside("all_sigma", flag_sigma_outliers_series(
        by_series(raw, "counter_id"), traffic.COUNTS, k=k, by="counter_id", reason="reason"))
    tables.write("sigma_kept", flagged.filter(F.col("reason").isNull()).drop("reason"))
    tables.write("sigma_removed", flagged.filter(F.col("reason").isNotNull()))


def write_company_layers(tables: TableSet, root: str) -> None:
    """Source, dirty and staged layers of the company table: the cleaned
    profiles, the same with injected defects, and these without copies."""
    src = tables.write("airport_src", companies.clean_company_profiles(tables.spark, root))
    dirty = tables.write("airport_dirty", companies.dirtify_profiles(src))
    tables.write("airport_stage", dirty.dropDuplicates())


def write_quotes(tables: TableSet, root: str) -> None:
    """Share quotes that fit their types, and the others with the reason."""
    typed, rejected = prices.split_quotes(prices.quotes(tables.spark, root))
    tables.write("typed_quotes", typed)
    tables.write("rejected_quotes", rejected)


def write_esg_table(tables: TableSet, root: str) -> None:
    """The staged ESG table: scraped ratings plus the curated peers."""
    tables.write("esg_ratings", esg.esg_ratings(tables.spark, root))
