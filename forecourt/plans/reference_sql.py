"""Reference SQL for DuckDB, written independently of the Spark plans.

Each ``sql/<name>.sql`` file states what one model or report returns, in
terms of the raw tables and other models by name. ``reference_sql(name)``
prefixes the models it depends on as common table expressions, so the
result runs on a database where only the raw tables exist as views. The vehicle
models have no SQL; queries that read them need them as views too. Tests compare
each Spark job with it.
"""

from __future__ import annotations

import re
from datetime import date
from functools import cache
from pathlib import Path

from forecourt.session import DEFAULT_AS_OF

SQL_DIR = Path(__file__).parent / "sql"


@cache
def _texts() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(SQL_DIR.glob("*.sql"))}


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(_texts())


def _deps(name: str, texts: dict[str, str]) -> list[str]:
    body = texts[name]
    return [other for other in texts if other != name and re.search(rf"\b{re.escape(other)}\b", body)]


def reference_sql(name: str, as_of: date = DEFAULT_AS_OF) -> str:
    """A self-contained DuckDB query for ``name`` over the raw-table views."""
    texts = _texts()
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for d in _deps(n, texts):
            visit(d)
        order.append(n)

    visit(name)
    ctes = [f"{n} as (\n{texts[n]}\n)" for n in order[:-1]]
    body = texts[name]
    sql = body if not ctes else "with " + ",\n".join(ctes) + f"\nselect * from (\n{body}\n)"
    return sql.replace("{as_of}", as_of.isoformat())
