"""Quality rules that clean a document line by line before judging it.

Lines that look like navigation, boilerplate, shouting or strings of signs are
removed first.  A document is rejected if too much of its text goes with them,
or if it is too short or repeats itself.  Everything is expressed with Spark's
own functions on the arrays of a document's lines and words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.boilerplate import NOTICES, PAGE
from skyledger.llm.rows import SPACES, WORD, packed, unpacked

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
# A document needs this many words, and at most this percentage may repeat.
LEAST_WORDS = 10
MOST_REPEATED = 20
# The share of characters that a document may lose with its bad lines.
MOST_LOST = 0.5

def _any_of(phrases: dict[str, tuple[str, ...]]) -> str:
    """A pattern for any of the phrases as whole words."""
    every = sorted({phrase for own in phrases.values() for phrase in own})
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(every) + r")(?![\p{L}\p{N}])"


NOTICE = _any_of(NOTICES)
NOTICE_OR_PAGE = _any_of({"notices": sum(NOTICES.values(), ()), "page": sum(PAGE.values(), ())})
# A line of up to so many words is boilerplate if it has a notice; a longer one,
# of up to so many characters, needs a second sign.
SHORT_NOTICE = 8
LONGEST_BOILERPLATE = 200

_END = r"[\x20\t\r]*+(?:\n\s*+|\z)"
# Five or more lines in a row of up to four words, without punctuation at their
# end: entries of a menu.  Items with a number or bullet are a list.
MENU = (r"(?dm)(?:^[\x20\t]*+(?![-*+•–\d])(?=[^\n]{1,40}+(?:\n|\z))\S++(?:[\x20\t]++\S++){0,3}+"
        r"(?<![.,;:!?…。！？、，\"'’”»)\]-])" + _END + "){5,}+")
# Three or more lines in a row in capitals; fewer may be a heading.
_CAPITALS = r"(?=(?:[^\n\p{Lu}\p{Ll}]*+\p{Lu}){5})[^\n\p{Ll}]++(?:\n\s*+|\z)"
SHOUTING = r"(?dm)(?:^" + _CAPITALS + "){3,}+"
# A single line in capitals is no heading from this many words on.
LONGEST_HEADING = 10


def without_runs(text: Column) -> Column:
    """The text without menus of one entry a line and passages in capitals."""
    return F.regexp_replace(F.regexp_replace(text, MENU, ""), SHOUTING, "")


def line_is_text(line: Column) -> Column:
    """Whether a line passes the rules on signs, navigation, boilerplate and capitals."""
    words = F.regexp_count(line, F.lit(r"\S+"))
    signs = F.regexp_count(line, F.lit(r"[#*$%&|<>!=~^_]"))
    bars = F.regexp_count(line, F.lit(r"[|»›>]"))
    small = F.lower(line)
    notice = small.rlike(NOTICE) & ((words <= SHORT_NOTICE) | (F.regexp_count(small, F.lit(NOTICE_OR_PAGE)) > 1))
    # Cheap tests come first: most lines have no signs at all.
    return ~((signs > 2) & (2 * signs > words + 2) | (bars >= 2) & (4 * bars >= words)
             | (F.length(line) <= LONGEST_BOILERPLATE) & notice
             | (words > LONGEST_HEADING) & line.rlike(r"\p{Lu}{2}") & ~line.rlike(r"\p{Ll}"))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows that occur more than once.

    Windows are compared by their hashes.  Sorted hashes bring equal windows
    side by side; their sorted positions tell how many words they cover.
    Each array is a column of its own, so that it is computed once per row.
    """
    df = df.withColumn("windows", F.slice(F.transform("words", lambda w, i: F.xxhash64(
        w, *[F.get("words", i + k) for k in range(1, WINDOW)])), F.lit(1),
        F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    df = df.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("places", F.array_sort(F.transform(F.filter("ordered", lambda x, k: (
        x["h"].eqNullSafe(F.get("ordered", k - 1)["h"]) | x["h"].eqNullSafe(F.get("ordered", k + 1)["h"]))),
        lambda x: x["i"])))
    covered = F.aggregate(F.transform("places", lambda p, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of the text, ``cleaned`` (the text without its bad lines),
    ``base_failed`` (too short or too repetitive) and ``kept``.

    Words are what ASCII white space separates.  ``n_dup_lines`` counts lines
    with a word that equal an earlier one.  A NULL or empty text has no words
    and is not kept.
    """
    df = packed(docs, own=F.coalesce(text, F.lit("")))
    df = (df.withColumn("words", F.array_remove(F.split("own", SPACES + "+"), ""))
            .withColumn("lines", F.split("own", "\n"))
            .withColumn("spoken", F.filter("lines", lambda x: x.rlike(WORD))))
    df = _repeated_words(df)
    n_words = F.size("words").cast("long")
    df = df.withColumns({
        "n_words": n_words,
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count("own", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("spoken") - F.size(F.array_distinct("spoken"))).cast("long"),
        "cleaned": F.array_join(F.filter(F.split(without_runs(F.col("own")), "\n"), line_is_text), "\n")})
    df = df.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    lost = F.length("own") - F.length("cleaned")
    df = df.withColumn("kept", ~F.col("base_failed") & (lost <= MOST_LOST * F.length("own")))
    return unpacked(df, *COUNTS, "cleaned", "base_failed", "kept")
