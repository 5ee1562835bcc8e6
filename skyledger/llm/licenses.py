"""License detection by template markup.

A license template is its wording with regions that may vary: ``[...]`` may be
left out, and ``{n}`` stands for up to n words of any kind, such as a name.
Templates are compiled into small automata over words; a text has the license
when its words lead one of them from the first to the last mandatory word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.license_templates import PHRASES, TEMPLATES
from skyledger.llm.rows import in_small_batches, packed, unpacked

ANY = None
# Lower-cases A-Z and turns ASCII signs and white space into spaces.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


class Template:
    """States are places in the wording.  ``steps`` has, for each state, the
    word that leads on (``ANY`` for all) or nothing, and ``skips`` the states
    that can be reached without a word."""

    def __init__(self, markup: str):
        self.steps: list[tuple[bytes | None] | None] = []
        self.skips: list[list[int]] = []
        opened: list[int] = []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}\s]+", markup):
            if part == "[":
                opened.append(self._add(None))
            elif part == "]":
                self.skips[opened.pop()].append(len(self.steps))
            elif part[0] == "{":
                for _ in range(int(part[1:-1])):
                    self.skips[self._add((ANY,))].append(len(self.steps))
            else:
                for word in _words(part):
                    self._add((word,))
        self.end = self._add(None)
        # The words before the first region that may vary: where to start looking.
        lead = re.match(r"[^\[\]{}]+", markup)
        if not lead:
            raise ValueError("a template must begin with mandatory words")
        self.lead = b" " + b" ".join(_words(lead[0])) + b" "

    def _add(self, step: tuple[bytes | None] | None) -> int:
        self.steps.append(step)
        self.skips.append([] if step else [len(self.steps)])
        return len(self.steps) - 1

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s <= self.end and s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def accepts(self, text: bytes, at: int) -> bool:
        """Whether the words from position ``at`` on follow the template."""
        states = self._reach({0})
        while states and self.end not in states:
            stop = text.find(b" ", at)
            if stop < 0:
                return False
            word, at = text[at:stop], stop + 1
            states = self._reach({s + 1 for s in states
                                  if self.steps[s] and self.steps[s][0] in (ANY, word)})
        return bool(states)


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def _scan(text: str | None, templates: dict[str, list[Template]]) -> tuple:
    words = _words(text or "")
    joined = b" " + b" ".join(words) + b" "
    found = sorted((at, label) for phrase, label in PHRASES.items()
                   for at in _places(joined, b" " + phrase.encode() + b" "))
    base = {label for _, label in found}
    full = {label for label, own in templates.items()
            if any(t.accepts(joined, at + 1) for t in own for at in _places(joined, t.lead))}
    first = joined.count(b" ", 0, found[0][0]) if found else None
    last = joined.count(b" ", 0, found[-1][0]) if found else None
    score = 1.0 if full else 0.5 if base else 0.0
    return len(words), len(found), first, last, sorted(base), sorted(base | full), score


COLUMNS = ("n_words", "n_places", "first_word", "last_word", "phrase_labels", "labels", "score")


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the licenses that a text names or contains.

    ``n_places`` counts where one of ``PHRASES`` stands, ``first_word`` and
    ``last_word`` number the words where the first and last begin (NULL if
    there is none), ``labels`` adds the licenses whose template accepts part of
    the text.  ``score`` is 1 with an accepted template, 0.5 with phrases only
    and else 0.  A NULL text counts as empty.
    """
    kind = ("n_words long, n_places long, first_word long, last_word long, "
            "phrase_labels array<string>, labels array<string>, score double")

    @F.pandas_udf(kind)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        templates = {label: [Template(t) for t in own] for label, own in TEMPLATES.items()}
        for texts in batches:
            rows = pd.DataFrame([_scan(t, templates) for t in texts], columns=list(COLUMNS))
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    found = packed(in_small_batches(docs), text=text).withColumn("found", find("text"))
    return unpacked(found.select("row", "found.*"), *COLUMNS)
