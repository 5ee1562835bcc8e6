"""Date parsing and calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names as printed in Austrian traffic sheets, January to December.
AUSTRIAN_MONTHS = ["Jänner", "Februar", "März", "April", "Mai", "Juni",
                   "Juli", "August", "September", "Oktober", "November",
                   "Dezember"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Fixed-width numeric formats: a shape check, the digits rearranged into
# ISO order and Spark's own string-to-date cast, which rejects days that do
# not exist.  This is much cheaper than a general pattern parser.  Each
# entry: the shape, then how to build ``yyyy-MM-dd`` text from the input.
def _iso_from_dmy2(t: Column) -> Column:
    return F.concat(F.lit("20"), F.substring(t, 7, 2), F.lit("-"), F.substring(t, 4, 2),
                    F.lit("-"), F.substring(t, 1, 2))


def _iso_from_dmy4(t: Column) -> Column:
    return F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2),
                    F.lit("-"), F.substring(t, 1, 2))


_FIXED_FORMATS = {
    "dd.MM.yy": (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$", _iso_from_dmy2),
    "dd.MM.yyyy": (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$", _iso_from_dmy4),
    "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", lambda t: t),
}


def _parse_one(text: Column, fmt: str) -> Column:
    spec = _FIXED_FORMATS.get(fmt)
    if spec is None:
        return F.try_to_date(text, fmt)
    shape, to_iso = spec
    return F.when(text.rlike(shape), to_iso(text).try_cast("date"))


def parse_date(c, formats: Sequence[str], trim: bool = True) -> Column:
    """First format that yields a valid calendar date, else NULL.

    Two-digit years (``yy``) fall in 2000-2099.  Invalid dates such as
    31 February give NULL instead of an error.  The numeric formats
    ``dd.MM.yy``, ``dd.MM.yyyy`` and ``yyyy-MM-dd`` are read from their
    digits; other patterns use ``try_to_date``.
    """
    text = F.trim(_col(c)) if trim else _col(c)
    return F.coalesce(*[_parse_one(text, f) for f in formats])


def date_format_of(c, formats: Sequence[str], unparsed: str = "unparsed",
                   trim: bool = True) -> Column:
    """Name of the first format that parses ``c``, or ``unparsed``."""
    text = F.trim(_col(c)) if trim else _col(c)
    expr = F.lit(unparsed)
    for f in reversed(list(formats)):
        expr = F.when(_parse_one(text, f).isNotNull(),
                      F.lit(f)).otherwise(expr)
    return expr


def month_number(name, names: Sequence[str] = AUSTRIAN_MONTHS) -> Column:
    """1-based month number of a month name (trimmed), NULL if unknown."""
    lookup = F.create_map(*[x for i, n in enumerate(names)
                            for x in (F.lit(n), F.lit(i + 1))])
    return F.try_element_at(lookup, F.trim(_col(name)))


def month_name_to_date(name, year, names: Sequence[str] = AUSTRIAN_MONTHS,
                       strict: bool = True) -> Column:
    """First day of the named month in ``year``.

    With ``strict`` an unknown month name raises an error at run time;
    otherwise it gives NULL.
    """
    month = month_number(name, names)
    if strict:
        month = F.when(month.isNull() & _col(name).isNotNull(),
                       F.raise_error(F.concat(F.lit("unknown month name: "),
                                              _col(name)))).otherwise(month)
    return F.make_date(_col(year), month, F.lit(1))


def period_key(d, grain: str = "month") -> Column:
    """``yyyy-MM`` for months, the year number for years."""
    if grain == "month":
        return F.date_format(_col(d), "yyyy-MM")
    if grain == "year":
        return F.year(_col(d))
    raise ValueError(f"unknown grain {grain!r}")


def month_end(d) -> Column:
    """Last day of the date's month (month periods are labelled by it)."""
    return F.last_day(_col(d))


def year_end(d) -> Column:
    """31 December of the date's year."""
    return F.make_date(F.year(_col(d)), F.lit(12), F.lit(31))
