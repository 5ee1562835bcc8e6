"""Extraction from stored web pages.

Pages are rows ``(page_id, ..., html)``.  Parsing runs in ``mapInPandas``
over page partitions with the standard library's ``html.parser`` (Spark's
``xpath`` only reads well-formed XML, which ordinary HTML is not).  The
Python step only turns one page into element or table-row records; picking
fields, pivoting them into records and deduplicating are Spark operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip_space

# The page parser runs on executors.  Pickling this module's functions by
# value ships them with each task, so executors need only the standard
# library and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
         "meta", "param", "source", "track", "wbr"}

# End tags that HTML allows to be left out: a new cell, row or section closes
# the open ones of these kinds, up to the enclosing element named last.
_CLOSES = {"td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "tr": ({"tr", "td", "th"}, {"table"}),
           **{t: ({"thead", "tbody", "tfoot", "tr"}, {"table"}) for t in ("thead", "tbody", "tfoot")}}


class _Page(HTMLParser):
    """One pass over a page, keeping every element's tag, class attribute,
    parent and full text (nested text included, ``<br>`` as a newline).

    Elements still open when the markup ends are marked as not closed.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.chunks: list[str] = []
        self.elements: list[dict] = []
        self.stack: list[int] = []

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            if tag == "br":
                self.chunks.append("\n")
            return
        self._close_before(tag)
        cls = None
        for k, v in attrs:
            if k == "class":
                cls = v if v is not None else ""
        parent = self.stack[-1] if self.stack else -1
        self.elements.append({"tag": tag, "cls": cls, "parent": parent,
                              "start": len(self.chunks), "end": None})
        self.stack.append(len(self.elements) - 1)

    def _close_before(self, tag):
        kinds, around = _CLOSES.get(tag, ((), ()))
        last = None
        for depth in range(len(self.stack) - 1, -1, -1):
            name = self.elements[self.stack[depth]]["tag"]
            if name in around:
                break
            if name in kinds:
                last = depth
        if last is not None:
            self._close(last)

    def _close(self, depth):
        for idx in self.stack[depth:]:
            self.elements[idx]["end"] = len(self.chunks)
        del self.stack[depth:]

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self.chunks.append("\n")
        elif tag not in _VOID:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.elements[self.stack[depth]]["tag"] == tag:
                self._close(depth)
                return

    def handle_data(self, data):
        self.chunks.append(data)

    def text(self, idx: int) -> str:
        e = self.elements[idx]
        return "".join(self.chunks[e["start"]:e["end"]])


def parse_page(html: str | None) -> _Page:
    page = _Page()
    if html:
        try:
            page.feed(html)
            page.close()
        except Exception:
            pass
    return page


# -- elements ----------------------------------------------------------------

ELEMENT_SCHEMA = "page_id long, tag string, css_class string, pos int, text string"


def page_elements(html: str | None, wanted: Sequence[tuple[str | None, str]]
                  ) -> list[tuple[str, str, int, str]]:
    """Closed elements whose class attribute equals a wanted class (and
    whose tag matches, unless the wanted tag is None), in document order.
    ``pos`` counts within each wanted ``(tag, class)`` pair."""
    page = parse_page(html)
    counters: dict[tuple, int] = {}
    out = []
    for idx, e in enumerate(page.elements):
        if e["end"] is None or e["cls"] is None:
            continue
        for tag, cls in wanted:
            if e["cls"] == cls and (tag is None or tag == e["tag"]):
                key = (tag, cls)
                pos = counters.get(key, 0)
                counters[key] = pos + 1
                out.append((e["tag"], cls, pos,
                            page.text(idx)))
    return out


def extract_elements(pages: DataFrame, wanted: Sequence[tuple[str | None, str]],
                     id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per matching element: ``page_id, tag, css_class, pos, text``.

    ``wanted`` lists ``(tag, class)`` pairs; a ``None`` tag matches any
    element with that exact class attribute.  ``text`` is the element's
    full text, untrimmed (``<br>`` becomes a newline).
    """
    wanted = [tuple(w) for w in wanted]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for pid, html in zip(batch[id_col], batch[html_col]):
                for tag, cls, pos, text in page_elements(html, wanted):
                    rows.append((int(pid), tag, cls, pos, text))
            if rows:
                yield pd.DataFrame(rows, columns=["page_id", "tag", "css_class", "pos", "text"])

    return pages.select(F.col(id_col).cast("long").alias(id_col), html_col).mapInPandas(
        run, ELEMENT_SCHEMA)


# -- tables ------------------------------------------------------------------

TABLE_SCHEMA = "page_id long, row_no int, cells array<string>"


def _nearest(page: _Page, idx: int, tags: set[str]) -> int:
    p = page.elements[idx]["parent"]
    while p != -1 and page.elements[p]["tag"] not in tags:
        p = page.elements[p]["parent"]
    return p


def page_table_rows(html: str | None, css_class: str | None = None,
                    match: str | None = None, index: int = 0,
                    skip_rows: int = 0) -> list[list[str]]:
    """Rows of the ``index``-th table (document order) whose class attribute
    equals ``css_class`` and, with ``match``, whose text contains it.

    Each row is the trimmed full text of its ``th``/``td`` cells in order.
    A table the markup ends inside gives no rows.
    """
    page = parse_page(html)
    tables = [i for i, e in enumerate(page.elements)
              if e["tag"] == "table"
              and (css_class is None or e["cls"] == css_class)
              and (match is None or match in page.text(i))]
    if index >= len(tables):
        return []
    table = tables[index]
    if page.elements[table]["end"] is None:
        return []
    rows: dict[int, list[str]] = {}
    order: list[int] = []
    for i, e in enumerate(page.elements):
        if e["tag"] == "tr" and _nearest(page, i, {"table"}) == table:
            rows[i] = []
            order.append(i)
        elif e["tag"] in ("td", "th"):
            tr = _nearest(page, i, {"tr", "table"})
            if tr in rows:
                rows[tr].append(page.text(i).strip())
    return [rows[i] for i in order][skip_rows:]


def extract_tables(pages: DataFrame, css_class: str | None = None,
                   match: str | None = None, index: int = 0, skip_rows: int = 0,
                   id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Grid rows of one table per page: ``page_id, row_no, cells``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, nos, cells = [], [], []
            for pid, html in zip(batch[id_col], batch[html_col]):
                for n, row in enumerate(page_table_rows(html, css_class, match,
                                                        index, skip_rows)):
                    ids.append(int(pid))
                    nos.append(n)
                    cells.append(row)
            if ids:
                yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"),
                                    "row_no": pd.Series(nos, dtype="int32"),
                                    "cells": pd.Series(cells, dtype=object)})

    return pages.select(F.col(id_col).cast("long").alias(id_col), html_col).mapInPandas(
        run, TABLE_SCHEMA)


# -- records -----------------------------------------------------------------

def records_from_elements(elements: DataFrame, fields: dict[str, tuple],
                          pick: str = "first") -> DataFrame:
    """One row per page with one column per field.

    ``fields`` maps a field name to ``(tag, class)``; the field's value is
    the text of the first (or, with ``pick='last'``, last) matching element.
    """
    cond = None
    for name, (tag, cls) in fields.items():
        hit = F.col("css_class") == cls
        if tag is not None:
            hit = hit & (F.col("tag") == tag)
        cond = F.when(hit, F.lit(name)) if cond is None else cond.when(hit, F.lit(name))
    keyed = elements.withColumn("_field", cond).filter(F.col("_field").isNotNull())
    chooser = F.min_by if pick == "first" else F.max_by
    return (keyed.groupBy("page_id").pivot("_field", list(fields))
                 .agg(chooser("text", "pos")))


def extract_record(pages: DataFrame, fields: dict[str, tuple],
                   keep: Sequence[str] = ("page_id",)) -> tuple[DataFrame, DataFrame]:
    """One record per page from the first element of each field.

    ``fields`` maps a column name to ``(tag, class)``.  Returns the
    accepted records and the rejected pages (any field absent), each with
    the ``keep`` columns of the page.
    """
    elements = extract_elements(pages.select("page_id", "html"), list(fields.values()))
    elements = elements.withColumn("text", strip_space("text"))
    rec = records_from_elements(elements, fields)
    out = pages.select(*keep).join(rec, "page_id", "left")
    missing = F.lit(False)
    for name in fields:
        missing = missing | F.col(name).isNull()
    out = out.withColumn("rejected", missing)
    return out.filter(~F.col("rejected")).drop("rejected"), out.filter(F.col("rejected"))


def extract_matches(pages: DataFrame, tag: str | None, css_class: str,
                    pick: str = "all", name: str = "value") -> DataFrame:
    """Text of the elements with a tag and exact class: all of them in
    document order (``pos``), or only the ``first`` or ``last`` per page."""
    elements = (extract_elements(pages.select("page_id", "html"), [(tag, css_class)])
                .select("page_id", "pos", strip_space("text").alias(name)))
    if pick == "all":
        return elements
    chooser = F.min_by if pick == "first" else F.max_by
    return elements.groupBy("page_id").agg(chooser(name, "pos").alias(name))
