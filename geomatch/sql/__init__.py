"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<name>.sql`` file computes the rows of the job of the same name over
views named after the input tables. A file may also read the result of
another file by its name (for example ``ingest_positions`` or
``feed_reasons``, every message with its validation outcome);
``reference_sql`` adds each such statement, and the ones it reads in turn,
as common table expressions, so the result is one statement over the raw
tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _reads(name: str, names: list[str]) -> list[str]:
    body = _strip_comments(sql_text(name))
    return [n for n in names if n != name and re.search(rf"\b{n}\b", body)]


def _inputs_in_order(name: str) -> list[str]:
    """Statements ``name`` reads, directly or not, each after the ones it reads."""
    names = available()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _reads(n, names):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    return order


def reference_sql(name: str) -> str:
    """One DuckDB statement over the raw tables computing job ``name``."""
    body = _strip_comments(sql_text(name)).strip()
    needed = _inputs_in_order(name)
    if not needed:
        return body
    ctes = [f"{dep} AS (\n{_strip_comments(sql_text(dep)).strip()}\n)" for dep in needed]
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
