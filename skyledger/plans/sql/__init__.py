"""DuckDB statements that state what several queries return.

Each ``<query>.sql`` file is SQL over the raw tables registered as views
under their table names.  A statement may use another one as a subquery by
writing ``{{other_name}}``.  The test suite runs them beside the Spark
queries and compares the results.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def statement(name: str) -> str:
    """The statement for ``name`` with its includes expanded."""
    def expand(match):
        return "(\n" + statement(match.group(1)) + "\n)"
    return _INCLUDE.sub(expand, _text(name))


def all_statements() -> dict[str, str]:
    names = sorted(e.name[:-4] for e in resources.files(__name__).iterdir()
                   if e.name.endswith(".sql"))
    return {n: statement(n) for n in names}
